-- needs: classified
SELECT 'decoded' AS outcome, count(*) AS n_rows FROM classified WHERE reason IS NULL
UNION ALL
SELECT 'rejected', count(*) FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT 'replayed', (SELECT count(*) FROM uplinks) - (SELECT count(*) FROM classified)
