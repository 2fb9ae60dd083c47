"""The enrolment master (one row per enrolment), its incremental refresh and downstream student analyses."""
