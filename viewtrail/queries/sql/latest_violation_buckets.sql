-- uses: stream_violation_rollup
SELECT * FROM stream_violation_rollup WHERE violations > 0 ORDER BY ts DESC LIMIT 20
