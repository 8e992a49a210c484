SELECT * FROM clean_campaigns WHERE campaign_contradiction OR campaign_budget IS NULL
