SELECT DISTINCT notice_id, notice_time, detail.object.key AS file_path,
       detail.object.size AS size_bytes
FROM file_notices
WHERE notice_source = 'object.store' AND detail_type = 'Object Created'
  AND detail.bucket.name = 'raw-exports' AND ends_with(detail.object.key, '.parquet')
