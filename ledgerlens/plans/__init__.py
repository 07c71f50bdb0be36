"""Jobs built from the operators: each takes a session and a folder of
tables (``invoice_lines``, ``landing_files``, ``loaded_transactions``) and
returns its result as a DataFrame, writing stage tables where the job's
purpose is to write them."""
