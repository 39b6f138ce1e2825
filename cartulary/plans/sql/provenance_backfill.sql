WITH traced AS (
    SELECT id, filing_type, sorted_set([legacy_event_id] || [whole(e, '') FOR e IN items(d, '.header.legacyIds')])
        AS event_ids
    FROM filed WHERE source IS NULL
)
SELECT id AS filing_id, event_ids, if(len(event_ids) > 0 OR filing_type = 'epoch', 'LEGACY', 'NATIVE') AS new_source,
    len(event_ids) - (SELECT count(*) FROM legacy_events WHERE list_contains(event_ids, event_id)) AS unknown_events
FROM traced
