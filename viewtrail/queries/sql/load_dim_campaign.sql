SELECT DISTINCT
    campaign_id, advertiser_id, advertiser_name, campaign_type, budget_tier,
    if(target_genres IS NULL, NULL, coalesce(list_aggregate(target_genres, 'string_agg', ','), ''))
        AS target_genres
FROM campaign_catalog
