WITH runs AS ({parse_run_records})
SELECT model, count(*) AS n_runs, avg(fold_val_rmse) AS mean_fold_val_rmse, avg(fold_test_rmse) AS mean_fold_test_rmse,
       avg(val_rmse) AS mean_val_rmse, avg(test_rmse) AS mean_test_rmse, count(endtime) AS n_finished, avg(duration_s) AS mean_duration_s
FROM runs GROUP BY model
