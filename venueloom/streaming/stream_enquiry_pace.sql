SELECT e.hotel_id, date_trunc('week', enquired_on)::DATE AS week_start, demand_tier,
    count(*) AS enquiry_count,
    count(*) FILTER (is_blackout) AS blackout_count,
    sum(if(pax >= 1, pax, 0))::BIGINT AS total_pax
FROM {{ distinct_enquiries }} e JOIN {{ lookup_demand_tier }} USING (enquiry_id)
WHERE demand_tier IS NOT NULL
GROUP BY ALL
