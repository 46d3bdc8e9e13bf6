-- uses: rfm_runs
SELECT * EXCLUDE (run) REPLACE (monetary::DOUBLE AS monetary)
FROM rfm_runs
WHERE run = 'documented'
