WITH timed AS (
  SELECT run_id, record, try_strptime(record ->> '$.starttime', '%d/%m/%Y %H:%M:%S') AS starttime,
         try_strptime(record ->> '$.endtime', '%d/%m/%Y %H:%M:%S') AS endtime
  FROM run_log
),
folds AS (
  SELECT run_id, avg(v) FILTER (WHERE starts_with(k, 'Val')) AS fold_val_rmse, avg(v) FILTER (WHERE starts_with(k, 'Test')) AS fold_test_rmse,
         count(*) FILTER (WHERE starts_with(k, 'Val')) AS n
  FROM (SELECT run_id, k, TRY_CAST(record ->> ('$."' || k || '"') AS DOUBLE) AS v FROM (SELECT *, unnest(json_keys(record)) AS k FROM run_log))
  WHERE regexp_full_match(k, '(Val|Test)_RMSE_-?[0-9]+') GROUP BY run_id
)
SELECT t.run_id, starttime, endtime, date_diff('second', starttime, endtime) AS duration_s, record ->> '$.model' AS model,
       record ->> '$.target' AS target, CAST(record ->> '$.kfold' AS INTEGER) AS kfold, CAST(record ->> '$.tune' AS BOOLEAN) AS tune,
       CAST(record ->> '$.remove_outliers' AS BOOLEAN) AS remove_outliers, CAST(record ->> '$.use_hdb_data' AS BOOLEAN) AS use_hdb_data,
       CAST(record ->> '$.Val_RMSE' AS DOUBLE) AS val_rmse, CAST(record ->> '$.Test_RMSE' AS DOUBLE) AS test_rmse,
       fold_val_rmse, fold_test_rmse, coalesce(n, 0)::INTEGER AS n_folds_reported
FROM timed t LEFT JOIN folds USING (run_id)
