SELECT (row_number() OVER (ORDER BY e))::INT AS row_no, e.* FROM engajamento e QUALIFY row_no <= 20
