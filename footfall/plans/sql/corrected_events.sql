WITH raw_events AS (${plans/corrected_exports})
${plans/flatten_events}
