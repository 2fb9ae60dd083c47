SELECT *,
       CASE WHEN regexp_full_match(u_data_colacao_digital, '\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}')
             AND NOT contains(u_data_colacao_digital, '0000')
            THEN try_strptime(u_data_colacao_digital, ['%Y-%m-%d', '%d/%m/%Y'])::DATE END AS ceremony_on,
       CASE WHEN regexp_full_match(sys_created_on, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             AND NOT starts_with(sys_created_on, '0000')
            THEN try_strptime(sys_created_on, '%Y-%m-%d %H:%M:%S') END AS created_at
FROM colacao
