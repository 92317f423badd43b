-- uses: air_stretches
SELECT rid, dawn::DATE AS day,
    sum(epoch_us(least(off_air, dawn + INTERVAL 1 DAY)) - epoch_us(greatest(on_air, dawn)))::BIGINT
        AS airtime_micros,
    count(*) AS stretches
FROM (SELECT *, unnest(range(on_air::DATE, off_air, INTERVAL 1 DAY)) AS dawn FROM air_stretches)
GROUP BY ALL
