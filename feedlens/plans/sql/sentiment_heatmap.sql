SELECT CAST(created_utc_parsed AS DATE) AS date,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 0) AS h_0,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 1) AS h_1,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 2) AS h_2,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 3) AS h_3,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 4) AS h_4,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 5) AS h_5,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 6) AS h_6,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 7) AS h_7,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 8) AS h_8,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 9) AS h_9,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 10) AS h_10,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 11) AS h_11,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 12) AS h_12,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 13) AS h_13,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 14) AS h_14,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 15) AS h_15,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 16) AS h_16,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 17) AS h_17,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 18) AS h_18,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 19) AS h_19,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 20) AS h_20,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 21) AS h_21,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 22) AS h_22,
       avg(sent_compound) FILTER (WHERE hour(created_utc_parsed) = 23) AS h_23
FROM scored_posts WHERE created_utc_parsed IS NOT NULL
GROUP BY 1
