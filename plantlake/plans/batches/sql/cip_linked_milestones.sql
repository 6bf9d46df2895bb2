-- Cleaning milestones once cleaning batches have moved to the production batches they name.
WITH moves AS (
    SELECT c.batch_id, p.batch_id AS moves_to
    FROM cleaning_parents c JOIN cleaning_parents p ON p.batch_id = c.parent_id AND NOT p.is_cleaning
)
SELECT coalesce(moves_to, g.batch_id) AS batch_id,
       min(COLUMNS('stage_a_cip_init_start')), max(COLUMNS('stage_a_cip_(cycle|release)')),
       min(COLUMNS('stage_b_cip_(init_start|unit)')), max(COLUMNS('stage_b_cip_(cycle|release)')),
       min(COLUMNS('stage_c_cip_(init|cycle)')),
       count(moves_to) AS linked_cip_batches, sum(raw_event_count)::BIGINT AS raw_event_count
FROM batch_process_times_gold g LEFT JOIN moves USING (batch_id)
GROUP BY 1
