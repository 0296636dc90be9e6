SELECT run_no, table_name, extracted, applied, raw_rows FROM load_figures WHERE replay = 'reload'
