-- Once everything has arrived, the stream has stored what the batch query returns.
SELECT * FROM campaign_anomalies
