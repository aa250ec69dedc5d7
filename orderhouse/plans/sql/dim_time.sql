SELECT time_id,
       printf('%02d:%02d:00', time_id // 100, time_id % 100) AS order_time,
       CAST(time_id // 100 AS INTEGER) AS hour,
       CAST(time_id % 100 AS INTEGER) AS minute,
       CASE WHEN time_id // 100 BETWEEN 5 AND 10 THEN 'Breakfast'
            WHEN time_id // 100 BETWEEN 11 AND 15 THEN 'Lunch'
            WHEN time_id // 100 BETWEEN 16 AND 21 THEN 'Dinner'
            ELSE 'Late-night' END AS timeslot
FROM (SELECT DISTINCT time_id FROM timed WHERE time_id IS NOT NULL)
