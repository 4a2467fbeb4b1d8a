-- Each snapshot date with the one before it.
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
FROM (SELECT DISTINCT snapshot_date FROM mapping_snapshots)
