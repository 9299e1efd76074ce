-- The latest content of each export file that was written again.
FROM raw_corrections
WHERE ends_with(file_path, '.parquet')
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_path)
