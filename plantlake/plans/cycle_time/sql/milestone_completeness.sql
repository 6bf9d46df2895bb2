-- Share of each week's lots that have each milestone.
WITH weekly AS (
    SELECT week_start, count(*) AS lot_count, count(COLUMNS('^(process|stage|batch_volume)_'))
    FROM (SELECT batch_id, week_start FROM lot_master) JOIN batch_process_times_gold USING (batch_id)
    GROUP BY 1
), shares AS (
    SELECT week_start, milestone, lot_count, filled_lots, filled_lots / lot_count AS filled_share
    FROM (UNPIVOT weekly ON COLUMNS(* EXCLUDE (week_start, lot_count)) INTO NAME milestone VALUE filled_lots)
)
SELECT s.*, earlier.filled_share AS previous_share
FROM shares s LEFT JOIN shares earlier ON earlier.milestone = s.milestone AND earlier.week_start = s.week_start - 7
