SELECT * EXCLUDE (replay, newest_update) FROM load_figures WHERE replay = 'usual'
