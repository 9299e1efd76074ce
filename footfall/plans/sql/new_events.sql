-- The rows of the export files that arrived, flattened.
WITH raw_events AS (FROM raw_arrivals WHERE ends_with(file_path, '.parquet'))
${plans/flatten_events}
