SELECT * REPLACE (left(folder, 10) AS folder) FROM {{archive_sink_hour}}
