WITH results AS (
    SELECT h.date_created AS adjustment_date, h.cycle_count_no, a.adjustment_number, a.items_on_count, a.edited_items_on_count
    FROM cycle_count_accuracy AS a
    JOIN cycle_count_hdr AS h USING (cycle_count_hdr_uid)
    WHERE CAST(a.date_created AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
      AND EXISTS (SELECT 1 FROM cycle_count_loc_criteria AS c
                  WHERE c.cycle_count_loc_criteria_uid = h.cycle_count_loc_criteria_uid AND c.location_id = 5)
)
SELECT adjustment_date, cycle_count_no AS cycle_count_number,
       coalesce(CAST(adjustment_number AS VARCHAR), 'Approved') AS adjustment_number,
       items_on_count AS items_counted, edited_items_on_count AS items_edited,
       round(100 - edited_items_on_count * 100.0 / nullif(items_on_count, 0), 2) AS accuracy_pct,
       (SELECT round(100 - sum(edited_items_on_count) * 100.0 / nullif(sum(items_on_count), 0), 2) FROM results) AS total_accuracy_pct
FROM results
