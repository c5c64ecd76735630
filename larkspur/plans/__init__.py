"""Jobs: functions of a session and a folder of tables that return a DataFrame."""
