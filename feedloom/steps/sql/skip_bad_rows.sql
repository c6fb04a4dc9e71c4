SELECT file_name, count(*) FILTER (loaded) AS n_loaded, count(reject_pos) AS n_skipped,
       min(reject_pos) AS first_skipped_line
FROM (SELECT file_name, false AS loaded, NULL AS reject_pos FROM csv_files
      UNION ALL SELECT file_name, true, NULL FROM load_bronze_csv
      UNION ALL SELECT file_name, false, reject_pos FROM load_rejects WHERE file_format = 'csv')
GROUP BY file_name
