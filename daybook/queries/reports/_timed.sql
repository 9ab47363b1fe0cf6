SELECT *, begin_ts::DATE AS day, date_diff('second', begin_ts, end_ts) AS seconds
FROM activities
