"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names. The SQL is written independently of the DataFrame
code, from the same rules, and tests compare the two row for row. NULL
handling is explicit: ``||`` propagates NULL like Spark's ``concat``.
"""

from ridgeline.functions import rules

# Valid web hits, one row per id (copies are identical).
_VALID = """
valid AS (
    SELECT DISTINCT ON (etl_ztg_id) *
    FROM web_hits
    WHERE exclude_hit = '0' AND hit_source IN ('1', '2')
)"""

# Newest lookup row per (lookup, id); the file version is <yyyyMMdd><HHmmss> from the file name.
_LOOKUPS = r"""
lookup_versions AS (
    SELECT *,
           regexp_extract(file_path, 'lookups/([^/]+)/', 1) AS lookup_name,
           regexp_extract(file_path, '_([0-9]{8})-([0-9]{6})\.[^/]*$', 1)
             || regexp_extract(file_path, '_([0-9]{8})-([0-9]{6})\.[^/]*$', 2) AS file_version
    FROM lookup_rows
),
lookup_newest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY lookup_name, col_00 ORDER BY file_version DESC, file_path DESC) AS rn
        FROM lookup_versions
    ) WHERE rn = 1
)"""

_CLASSIFIED = (
    "WITH"
    + _VALID
    + ","
    + _LOOKUPS
    + r""",
devices AS (
    SELECT col_00 AS device_id, col_03 AS device_type_raw, col_04 AS device_os
    FROM lookup_newest WHERE lookup_name = 'mobile_attributes'
),
keyed AS (
    SELECT v.*,
        v.post_cust_hit_datetime_mst AS mst_datetime,
        v.post_visid_high || '-' || v.post_visid_low AS visitor_id,
        v.post_visid_high || '-' || v.post_visid_low || '-' || v.visit_num AS visit_id,
        CAST(v.post_cust_hit_datetime_mst AS DATE) AS visit_date,
        lower(trim(v.post_evar17)) AS e,
        lower(trim(v.post_channel)) AS c,
        lower(trim(v.post_mobileappid)) AS a,
        lower(trim(d.device_os)) AS os,
        lower(trim(v.post_mobileosversion)) AS osv,
        lower(trim(d.device_type_raw)) AS dtype,
        lower(trim(v.post_prop40)) AS page_type,
        lower(trim(v.post_evar117)) AS n,
        lower(trim(v.post_evar118)) AS m,
        list_concat(
            coalesce(string_split(replace(lower(trim(v.post_prop31)), '-', '_'), ':')[2:], []::VARCHAR[]),
            coalesce(string_split(replace(lower(trim(v.post_prop32)), '-', '_'), ':')[2:], []::VARCHAR[])
        ) AS tokens,
        lower(trim(v.va_closer_id)) AS last_id,
        lower(trim(v.va_finder_id)) AS first_id,
        lower(trim(v.post_page_event)) AS pe
    FROM valid v LEFT JOIN devices d ON v.mobile_id = d.device_id
),
classified AS (
    SELECT *,
        CASE
            WHEN e = 'site-responsive' AND os IN ('android', 'ios') THEN 'mobile web'
            WHEN e = 'site-responsive' THEN 'web'
            WHEN (os = 'android' OR coalesce(osv LIKE '%android%', false))
                 AND (c = 'core-android' OR coalesce(a LIKE 'homesapp%', false))
                 AND e = 'app-android-instant' THEN 'android instant apps'
            WHEN e IN ('app-core', 'app-rentals') THEN 'mobile apps'
            ELSE 'others'
        END AS experience_type,
        CASE
            WHEN mobile_id = '0' AND c IS NOT NULL
                 AND c NOT IN ('core-ios', 'core-android', 'rentals-ios', 'rentals-android') THEN 'desktop'
            WHEN dtype = 'tablet' THEN 'tablet'
            WHEN dtype = 'mobile phone' THEN 'mobile phone'
            ELSE 'others'
        END AS device_type,
        CASE
            WHEN page_type IN ('ldp', 'ldp-quickview') THEN 'ldp'
            WHEN page_type IN ('srp', 'srp-list', 'srp-map', 'srp-photo', 'srp-list-map', 'srp-list-photo',
                               'srp-listmap', 'srp-fullmap', 'srp-summary-card', 'summary-card', 'map', 'ldp-map') THEN 'srp'
            WHEN page_type = 'home' THEN 'home'
            ELSE 'others'
        END AS page_type_group,
        CASE
            WHEN c = 'homes' THEN 'buy sell'
            WHEN c = 'rentals' THEN 'rentals'
            WHEN c = 'agent-finder' THEN 'far'
            WHEN c = 'mortgage' THEN 'mortgage'
            WHEN c IN ('news', 'advice') THEN 'news and insights'
            WHEN starts_with(c, 'marketing') THEN 'marketing'
            WHEN starts_with(c, 'advertising') THEN 'advertising'
            WHEN c = 'local' THEN 'local'
            ELSE 'others'
        END AS site_section,
        coalesce(
            CASE WHEN n IS NOT NULL AND n <> '' THEN
                CASE WHEN n IN ('for_sale', 'new_community', 'foreclosure', 'new_construction') THEN 'for sale'
                     WHEN n = 'for_rent' THEN 'for rent'
                     WHEN n = 'not_for_sale' THEN 'not for sale'
                     ELSE 'others' END
            END,
            CASE WHEN len(list_intersect(tokens, ['for_sale', 'new_community', 'new_home_plan'])) > 0 THEN 'for sale'
                 WHEN len(list_intersect(tokens, ['not_for_sale', 'recently_sold', 'off_market'])) > 0 THEN 'not for sale'
                 WHEN len(list_intersect(tokens, ['for_rent', 'rental', 'rentals'])) > 0 THEN 'for rent'
                 ELSE 'others' END
        ) AS property_status,
        coalesce(
            CASE WHEN n = 'not_for_sale' AND m = 'off_market' THEN 'off market'
                 WHEN n = 'not_for_sale' AND m = 'recently_sold' THEN 'recently sold'
                 WHEN n IN ('for_sale', 'new_community', 'foreclosure', 'new_construction') AND m = 'foreclosure' THEN 'foreclosure'
                 WHEN n IN ('for_sale', 'new_community', 'foreclosure', 'new_construction') AND m = 'new_plan' THEN 'new plan'
                 WHEN m IS NOT NULL AND m NOT IN ('off_market', 'recently_sold', 'foreclosure', 'new_plan') THEN 'not available'
            END,
            CASE WHEN list_contains(tokens, 'recently_sold') THEN 'recently sold'
                 WHEN list_contains(tokens, 'off_market') THEN 'off market'
                 WHEN list_contains(tokens, 'foreclosure') OR list_contains(tokens, 'foreclosures') THEN 'foreclosure'
                 WHEN list_contains(tokens, 'new_plan') THEN 'new plan'
                 ELSE 'not available' END
        ) AS property_status_sub,
        CASE last_id
            WHEN '1' THEN 'owned sites' WHEN '2' THEN 'paid search' WHEN '3' THEN 'organic search'
            WHEN '4' THEN 'display' WHEN '5' THEN 'email' WHEN '6' THEN 'direct (typed/bookmarked)'
            WHEN '7' THEN 'session refresh' WHEN '8' THEN 'owned social' WHEN '9' THEN 'referring domains'
            WHEN '10' THEN 'push notifications' WHEN '11' THEN 'affiliates' WHEN '12' THEN 'other campaigns'
            WHEN '13' THEN 'partner' WHEN '14' THEN 'paid social' WHEN '15' THEN 'public relations'
            WHEN '16' THEN 'content syndication' WHEN '17' THEN 'vanity url' WHEN '18' THEN 'owned cross platform'
            WHEN '19' THEN 'rich media' WHEN '20' THEN 'partner network sites'
            ELSE 'unknown'
        END AS marketing_channel
    FROM keyed
)
"""
)

HIT_VALIDITY_KEYS_SQL = (
    "WITH"
    + _VALID
    + """
SELECT etl_ztg_id,
       post_cust_hit_datetime_mst AS mst_datetime,
       post_visid_high || '-' || post_visid_low AS visitor_id,
       post_visid_high || '-' || post_visid_low || '-' || visit_num AS visit_id,
       visit_page_num AS visit_page_number,
       CAST(post_cust_hit_datetime_mst AS DATE) AS visit_date,
       year || month || day AS source_date
FROM valid
"""
)

HIT_PLATFORM_CLASSES_SQL = _CLASSIFIED + "SELECT etl_ztg_id, e AS experience, experience_type, device_type FROM classified"

HIT_PROPERTY_STATUS_SQL = _CLASSIFIED + "SELECT etl_ztg_id, property_status, property_status_sub FROM classified"

HIT_PAGE_CLASSES_SQL = _CLASSIFIED + "SELECT etl_ztg_id, page_type, page_type_group, site_section FROM classified"

HIT_CHANNEL_ATTRIBUTION_SQL = (
    _CLASSIFIED
    + """
SELECT etl_ztg_id,
       marketing_channel,
       CASE first_id
           WHEN '1' THEN 'owned sites' WHEN '2' THEN 'paid search' WHEN '3' THEN 'organic search'
           WHEN '4' THEN 'display' WHEN '5' THEN 'email' WHEN '6' THEN 'direct (typed/bookmarked)'
           WHEN '7' THEN 'session refresh' WHEN '8' THEN 'owned social' WHEN '9' THEN 'referring domains'
           WHEN '10' THEN 'push notifications' WHEN '11' THEN 'affiliates' WHEN '12' THEN 'other campaigns'
           WHEN '13' THEN 'partner' WHEN '14' THEN 'paid social' WHEN '15' THEN 'public relations'
           WHEN '16' THEN 'content syndication' WHEN '17' THEN 'vanity url' WHEN '18' THEN 'owned cross platform'
           WHEN '19' THEN 'rich media' WHEN '20' THEN 'partner network sites'
           ELSE 'unknown'
       END AS first_touch_marketing_channel,
       CASE WHEN marketing_channel = 'unknown' THEN 'unknown'
            WHEN last_id IN ('2', '4', '11', '12', '14', '16', '19') THEN 'total paid'
            WHEN last_id = '3' THEN 'organic search' WHEN last_id = '5' THEN 'email'
            WHEN last_id = '6' THEN 'direct' WHEN last_id = '8' THEN 'owned social'
            ELSE 'others' END AS corporate_view,
       CASE WHEN marketing_channel = 'unknown' THEN 'unknown'
            WHEN last_id IN ('2', '4', '11', '12', '16', '19') THEN 'total paid'
            WHEN last_id = '3' THEN 'organic search' WHEN last_id = '5' THEN 'email'
            WHEN last_id = '6' THEN 'direct' WHEN last_id = '8' THEN 'owned social'
            ELSE 'others' END AS kpi_channel_view,
       CASE WHEN marketing_channel = 'unknown' THEN 'unknown'
            WHEN last_id IN ('2', '4', '11', '12', '13', '14', '16', '19') THEN 'total paid'
            WHEN last_id IN ('15', '17') THEN 'others'
            ELSE 'total non-paid' END AS marketing_channel_group,
       CASE WHEN marketing_channel = 'unknown' THEN 'unknown'
            WHEN last_id IN ('2', '4', '11', '12', '14', '16', '19') THEN 'paid'
            WHEN last_id IN ('13', '15') THEN 'others'
            ELSE 'organic' END AS paid_vs_organic
FROM classified
"""
)

HIT_EVENT_FLAGS_SQL = (
    "WITH"
    + _VALID
    + """,
coded AS (
    SELECT *,
        coalesce(lower(trim(post_page_event)) IN ('0', '100'), false) AS gate,
        list_transform(string_split(lower(trim(post_event_list)), ','), lambda x: trim(x)) AS codes
    FROM valid
)
SELECT etl_ztg_id,
    CASE WHEN gate AND list_contains(codes, '253') THEN 'y' ELSE 'n' END AS social_share,
    CASE WHEN gate AND list_contains(codes, '239') THEN 'y' ELSE 'n' END AS sign_up,
    CASE WHEN gate AND list_contains(codes, '240') THEN 'y' ELSE 'n' END AS sign_in,
    CASE WHEN gate AND list_contains(codes, '241') THEN 'y' ELSE 'n' END AS sign_out,
    CASE WHEN gate AND list_contains(codes, '251') THEN 'y' ELSE 'n' END AS saved_item,
    CASE WHEN gate AND list_contains(codes, '221') THEN 'y' ELSE 'n' END AS lead_221,
    CASE WHEN gate AND list_contains(codes, '224') THEN 'y' ELSE 'n' END AS lead_224,
    CASE WHEN gate AND list_contains(codes, '225') THEN 'y' ELSE 'n' END AS lead_225,
    CASE WHEN gate AND list_contains(codes, '226') THEN 'y' ELSE 'n' END AS lead_226,
    CASE WHEN gate AND list_contains(codes, '227') THEN 'y' ELSE 'n' END AS lead_227,
    CASE WHEN gate AND list_contains(codes, '228') THEN 'y' ELSE 'n' END AS lead_228,
    CASE WHEN gate AND list_contains(codes, '230') THEN 'y' ELSE 'n' END AS lead_230,
    CASE WHEN gate AND list_contains(codes, '20110') THEN 'y' ELSE 'n' END AS lead_20110,
    CASE WHEN gate AND list_contains(codes, '186') THEN lower(trim(post_evar87)) END AS listing_id,
    CASE WHEN gate AND list_contains(codes, '187') THEN lower(trim(post_evar88)) END AS mpr_id,
    lower(trim(post_evar87)) AS persist_listing_id
FROM coded
"""
)

HIT_ROLE_IDS_SQL = (
    "WITH"
    + _VALID
    + """,
roles AS (SELECT *, lower(trim(post_evar81)) AS r FROM valid)
SELECT etl_ztg_id,
    r AS advertiser_id_raw,
    coalesce(
        nullif(regexp_extract(r, 'a.([0-9]+)', 1), ''),
        CASE WHEN r <> 'null' AND regexp_full_match(r, '[0-9]+') AND lower(trim(post_channel)) = 'agent-finder' THEN r END
    ) AS agent_advertiser_id,
    nullif(regexp_extract(r, 'b.([0-9]+)', 1), '') AS broker_advertiser_id,
    nullif(regexp_extract(r, 'o.([0-9]+)', 1), '') AS office_advertiser_id
FROM roles
"""
)

WEB_SUMMARY_SQL = (
    _CLASSIFIED
    + """
SELECT visit_date, visitor_id, visit_id, experience_type, device_type, page_type_group, site_section,
       property_status, marketing_channel, CAST(count(*) AS BIGINT) AS page_view_count
FROM classified
WHERE pe = '0'
GROUP BY ALL
"""
)

WEB_VISIT_SUMMARY_SQL = (
    _CLASSIFIED
    + """,
cal AS (
    SELECT CAST(col_00 AS DATE) AS cal_date, CAST(col_01 AS DATE) AS week_start, CAST(col_02 AS DATE) AS month_start
    FROM lookup_newest WHERE lookup_name = 'calendar'
)
SELECT visitor_id, visit_id, experience_type, device_type, visit_date, week_start, month_start,
       min(mst_datetime) AS visit_start_time, max(mst_datetime) AS visit_end_time,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND page_type_group = 'srp') AS BIGINT) AS srp_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND page_type_group = 'ldp') AS BIGINT) AS ldp_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND property_status = 'not for sale') AS BIGINT) AS pdp_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND property_status = 'for sale') AS BIGINT) AS for_sale_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND property_status = 'for rent') AS BIGINT) AS for_rent_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND site_section = 'local') AS BIGINT) AS local_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND site_section = 'news and insights') AS BIGINT) AS newsinsights_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND site_section = 'far') AS BIGINT) AS far_pageview_count,
       CAST(count(*) FILTER (WHERE pe = '0' AND site_section IN ('others', 'marketing', 'advertising')) AS BIGINT) AS others_pageview_count
FROM classified JOIN cal ON visit_date = cal_date
GROUP BY visitor_id, visit_id, experience_type, device_type, visit_date, week_start, month_start
"""
)

LOOKUP_REFRESH_SQL = (
    "WITH"
    + _LOOKUPS.replace("FROM lookup_rows", "FROM lookup_rows WHERE NOT (file_path LIKE 'lookups/geo\\_%' ESCAPE '\\' OR file_path LIKE 'lookups/calendar%' OR file_path LIKE 'lookups/product%')")
    + """
SELECT lookup_name, col_00 AS id, col_01 AS value_1, col_02 AS value_2, col_03 AS value_3, col_04 AS value_4,
       file_path AS source_file
FROM lookup_newest
"""
)

CUSTOMER_PARTIES_CURRENT_SQL = """
SELECT party_id, party_type, party_name, customer_type, split_part(advertiser_id, '.', 1) AS advertiser_id,
       sf_account_id, status, last_update_date_mst
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY party_id
        ORDER BY last_update_date_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST, party_name NULLS LAST,
                 advertiser_id NULLS LAST, sf_account_id NULLS LAST, status NULLS LAST) AS rn
    FROM party_changes
) WHERE rn = 1
"""

ACCOUNTS_CURRENT_SQL = """
SELECT sf_account_id AS account_id, party_name AS account_name, lower(customer_type) AS account_type,
       party_id AS cdh_party_id, status, last_update_date_mst AS systemmodstamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sf_account_id
        ORDER BY last_update_date_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST, party_id NULLS LAST,
                 party_name NULLS LAST) AS rn
    FROM party_changes WHERE sf_account_id IS NOT NULL
) WHERE rn = 1
"""

DEEDS_CLEAN_SQL = """
SELECT transaction_id,
    CASE WHEN regexp_full_match(latitude, '[0-9]+') THEN CAST(latitude AS BIGINT) / 1000000.0 END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[0-9]{8}[}J-R]')
         THEN -(CAST(substr(longitude, 1, 8) AS BIGINT) * 10 + (strpos('}JKLMNOPQR', substr(longitude, 9, 1)) - 1)) / 1000000.0
    END AS longitude,
    regexp_replace(property_house_number, '^0+', '') AS house_number,
    regexp_replace(property_apartment_unit_number, '^0+', '') AS unit_number,
    regexp_replace(property_street_name, '^0+', '') AS street_name,
    substr(property_zipcode, 1, 5) AS zip5,
    CASE WHEN TRY_CAST(sale_date AS BIGINT) > 0 THEN sale_date
         WHEN TRY_CAST(sale_date AS BIGINT) = 0 AND TRY_CAST(recording_date AS BIGINT) > 0 THEN recording_date
         ELSE '99991231' END AS transfer_date
FROM deed_records
"""

LISTING_VERSION_DEDUPE_SQL = """
SELECT CAST(CAST(listingdimkey AS DECIMAL(38, 0)) AS VARCHAR) AS listing_dim_key,
       listingid AS listing_id,
       effective_from_datetime AS mst_effective_from_datetime,
       effective_to_datetime AS mst_effective_to_datetime,
       CAST(effective_to_datetime AS DATE) AS effective_to_date,
       modified_created_datetime AS mst_modified_created_datetime,
       etl_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY TRY_CAST(listingdimkey AS DECIMAL(38, 0))
        ORDER BY effective_to_datetime, etl_create_date DESC, modified_created_datetime DESC,
                 effective_from_datetime DESC, listingid) AS rn
    FROM listing_changes
) WHERE rn = 1
"""

LISTINGS_HISTORY_BUILD_SQL = """
SELECT listingdimkey AS listing_dim_key, listingid AS listing_id, propertyid AS property_id,
       lower(listingstatus) AS listing_status, listingtype AS listing_type, lower(listingaddress) AS listing_address,
       listingcity AS listing_city, listingpostalcode AS listing_postal_code,
       listingagentofficedatasourceid AS mls_id, listingsourcealiasid AS mls_property_id,
       upper('A-' || trim(listingagentofficedatasourceid) || '-' || trim(listingagentsourcealiasid)) AS listing_agent_mls_set_id,
       upper('O-' || trim(listingagentofficedatasourceid) || '-' || trim(listingofficesourcealiasid)) AS listing_office_mls_set_id,
       CASE WHEN isdisplayed = '1' THEN 'y' ELSE 'n' END AS is_displayed,
       listing_current_price_double AS listing_current_price,
       effective_from_datetime AS mst_effective_from_datetime,
       effective_to_datetime AS mst_effective_to_datetime,
       modified_created_datetime AS mst_modified_created_datetime,
       'historical' AS bucket,
       CAST(year(effective_to_datetime) AS VARCHAR) AS year
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year(effective_to_datetime), TRY_CAST(listingdimkey AS DECIMAL(38, 0))
        ORDER BY modified_created_datetime DESC, effective_to_datetime, etl_create_date DESC,
                 -- rows still tied: the greatest row wins, as in the job
                 listingid DESC NULLS LAST, listingdimkey DESC NULLS LAST, propertyid DESC NULLS LAST,
                 listingstatus DESC NULLS LAST, listingtype DESC NULLS LAST, listingaddress DESC NULLS LAST,
                 listingcity DESC NULLS LAST, listingstate DESC NULLS LAST, listingpostalcode DESC NULLS LAST,
                 listingsourcealiasid DESC NULLS LAST, listingagentofficedatasourceid DESC NULLS LAST,
                 listingagentsourcealiasid DESC NULLS LAST, listingofficesourcealiasid DESC NULLS LAST,
                 isdisplayed DESC NULLS LAST, isrental DESC NULLS LAST, listing_current_price_double DESC NULLS LAST) AS rn
    FROM listing_changes
    WHERE effective_to_datetime < TIMESTAMP '9999-01-01'
) WHERE rn = 1
"""

PROPERTIES_HISTORY_BUILD_SQL = """
SELECT propertydimkey AS property_dim_key, propertyid AS property_id,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
       propertypostalcode AS property_postal_code,
       effective_from_datetime_mst AS mst_effective_from_datetime,
       effective_to_datetime_mst AS mst_effective_to_datetime,
       'historical' AS bucket,
       CAST(year(effective_to_datetime_mst) AS VARCHAR) AS year
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year(effective_to_datetime_mst), TRY_CAST(propertydimkey AS DECIMAL(38, 0))
        ORDER BY effective_from_datetime_mst DESC, effective_to_datetime_mst, etl_create_date DESC) AS rn
    FROM property_changes
    WHERE effective_to_datetime_mst < TIMESTAMP '9999-01-01'
) WHERE rn = 1
"""

GEOGRAPHY_FLATTEN_SQL = (
    "WITH"
    + _LOOKUPS.replace(
        "ORDER BY file_version DESC, file_path DESC",
        "ORDER BY TRY_CAST(col_03 AS TIMESTAMP) DESC NULLS LAST, file_version DESC, file_path DESC",
    )
    + """,
lv AS (SELECT replace(lookup_name, 'geo_', '') AS level, col_00 AS id, col_01 AS name, col_02 AS parent, col_04 AS tz
       FROM lookup_newest WHERE lookup_name LIKE 'geo%')
SELECT p.id AS postal_code, p.tz AS time_zone, c.id AS county_id, c.name AS county_name, m.id AS metro_id,
       m.name AS metro_name, s.id AS state_id, s.name AS state_name, sr.name AS subregion_name,
       r.name AS region_name, k.name AS country_name
FROM (SELECT * FROM lv WHERE level = 'postal') p
LEFT JOIN (SELECT * FROM lv WHERE level = 'county') c ON p.parent = c.id
LEFT JOIN (SELECT * FROM lv WHERE level = 'metro') m ON c.parent = m.id
LEFT JOIN (SELECT * FROM lv WHERE level = 'state') s ON m.parent = s.id
LEFT JOIN (SELECT * FROM lv WHERE level = 'subregion') sr ON s.parent = sr.id
LEFT JOIN (SELECT * FROM lv WHERE level = 'region') r ON sr.parent = r.id
LEFT JOIN (SELECT * FROM lv WHERE level = 'country') k ON r.parent = k.id
"""
)

LEADS_DEDUPE_LOAD_SQL = """
WITH tiered AS (
    SELECT *,
        CASE WHEN leadid IS NOT NULL AND leadid <> '00000000-0000-0000-0000-000000000000' THEN 1
             WHEN leadidxleads IS NOT NULL AND leadidxleads <> '' THEN 2
             WHEN sessionid IS NOT NULL AND sessionid <> '' THEN 3
             ELSE 4 END AS identity_tier
    FROM lead_events
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY identity_tier,
            CASE WHEN identity_tier = 1 THEN leadid END,
            CASE WHEN identity_tier = 2 THEN leadidxleads END,
            CASE WHEN identity_tier = 3 THEN sessionid END,
            CASE WHEN identity_tier >= 3 THEN listingid END,
            CASE WHEN identity_tier >= 3 THEN advertiserid END,
            CASE WHEN identity_tier >= 3 THEN contactvalue END,
            CASE WHEN identity_tier >= 3 THEN listingagentagentid END,
            CASE WHEN identity_tier >= 3 THEN listingofficeofficeid END
        ORDER BY TRY_CAST(etl_rd_arrival_year AS INT) DESC NULLS LAST, TRY_CAST(etl_rd_arrival_month AS INT) DESC NULLS LAST,
                 TRY_CAST(etl_rd_arrival_day AS INT) DESC NULLS LAST, TRY_CAST(etl_rd_arrival_hour AS INT) DESC NULLS LAST,
                 fulfillmentproductbitmaskid DESC NULLS LAST, hascobroke DESC NULLS LAST,
                 recipientcustomerid DESC NULLS LAST, recipientcustomersalesforceaccountid DESC NULLS LAST,
                 mstleadsubmitdatetime DESC NULLS LAST) AS rn
    FROM tiered
)
SELECT identity_tier, leadid AS lead_id, leadidxleads AS lead_id_xleads, sessionid AS session_id,
       listingid AS listing_id, advertiserid AS advertiser_id, contactvalue AS contact_value,
       listingagentagentid AS agent_id, listingofficeofficeid AS office_id,
       CASE WHEN fulfillmentproductbitmaskid & 128 <> 0 THEN 'agent showcase'
            WHEN fulfillmentproductbitmaskid & 8388608 <> 0 OR fulfillmentproductbitmaskid & 256 <> 0
                 OR fulfillmentproductbitmaskid & 2048 <> 0 THEN 'office showcase'
            WHEN fulfillmentproductbitmaskid & 64 <> 0 THEN 'office standard'
            WHEN hascobroke = 1 THEN 'co-broke'
            ELSE 'agent basic' END AS product_tier,
       CASE WHEN recipientcustomersalesforceaccountid IN ('NA', '')
            THEN CASE WHEN starts_with(recipientcustomerid, '0') THEN recipientcustomerid END
            ELSE recipientcustomersalesforceaccountid END AS recipient_salesforce_account_id,
       CASE WHEN starts_with(recipientcustomerid, '1-') THEN recipientcustomerid END AS recipient_legacy_account_id,
       date_trunc('second', try_strptime(mstleadsubmitdatetime, '%m/%d/%Y %H:%M:%S.%g')) AS mst_submit_datetime,
       mstleadsubmitdate AS mst_submit_date
FROM ranked WHERE rn = 1
"""

# Queries whose reference SQL is stated here, by query name.
REFERENCE_SQL = {
    "hit_validity_keys": HIT_VALIDITY_KEYS_SQL,
    "hit_platform_classes": HIT_PLATFORM_CLASSES_SQL,
    "hit_property_status": HIT_PROPERTY_STATUS_SQL,
    "hit_page_classes": HIT_PAGE_CLASSES_SQL,
    "hit_channel_attribution": HIT_CHANNEL_ATTRIBUTION_SQL,
    "hit_event_flags": HIT_EVENT_FLAGS_SQL,
    "hit_role_ids": HIT_ROLE_IDS_SQL,
    "web_summary": WEB_SUMMARY_SQL,
    "web_visit_summary": WEB_VISIT_SUMMARY_SQL,
    "lookup_refresh": LOOKUP_REFRESH_SQL,
    "deeds_clean": DEEDS_CLEAN_SQL,
    "listing_version_dedupe": LISTING_VERSION_DEDUPE_SQL,
    "listings_history_build": LISTINGS_HISTORY_BUILD_SQL,
    "properties_history_build": PROPERTIES_HISTORY_BUILD_SQL,
    "geography_flatten": GEOGRAPHY_FLATTEN_SQL,
    "leads_dedupe_load": LEADS_DEDUPE_LOAD_SQL,
}

# Live-listing identity counts per customer MLS set (address or property identity, whichever is tighter).
_LIVE_LISTINGS = """
WITH conf AS (
    SELECT *,
        TRY_CAST(listingdimkey AS DECIMAL(38, 0)) AS k,
        lower(listingaddress) AS listing_address,
        upper('A-' || trim(listingagentofficedatasourceid) || '-' || trim(listingagentsourcealiasid)) AS agent_set,
        upper('O-' || trim(listingagentofficedatasourceid) || '-' || trim(listingofficesourcealiasid)) AS office_set
    FROM listing_changes
),
live AS (
    SELECT * FROM conf
    WHERE lower(listingstatus) IN ('for sale', 'for rent') AND isdisplayed = '1'
      AND upper(listingcity) IS NOT NULL AND upper(listingcity) <> 'BINDER'
      AND {start_test} AND TIMESTAMP '2026-03-01 00:00:00' <= effective_to_datetime
),
grp AS (
    SELECT {address} AS addr, {second} AS second, propertyid, agent_set, office_set, max(k) AS k
    FROM live GROUP BY ALL
),
credited AS (
    SELECT agent_set AS customer, * FROM grp WHERE agent_set IS NOT NULL
    UNION ALL
    SELECT office_set AS customer, * FROM grp WHERE office_set IS NOT NULL
),
sizes AS (
    SELECT customer, count(DISTINCT propertyid) AS a, count(DISTINCT addr || second) AS b FROM credited GROUP BY customer
),
ident AS (
    SELECT c.customer, CASE WHEN s.a < s.b THEN c.propertyid ELSE c.addr || c.second END AS identity, max(c.k) AS k
    FROM credited c JOIN sizes s USING (customer)
    GROUP BY 1, 2
),
versions AS (
    SELECT k, listingtype, listingpostalcode FROM (
        SELECT TRY_CAST(listingdimkey AS DECIMAL(38, 0)) AS k, listingtype, listingpostalcode,
               row_number() OVER (PARTITION BY TRY_CAST(listingdimkey AS DECIMAL(38, 0))
                                  ORDER BY effective_to_datetime, etl_create_date DESC, modified_created_datetime DESC,
                                           effective_from_datetime DESC, listingid) AS rn
        FROM listing_changes
    ) WHERE rn = 1
),
per_customer AS (
    SELECT i.customer, v.listingtype AS listing_type, v.listingpostalcode AS listing_postal_code,
           CAST(count(DISTINCT i.k) AS BIGINT) AS listing_count
    FROM ident i LEFT JOIN versions v ON i.k = v.k
    GROUP BY 1, 2, 3
)
"""

CUSTOMER_LISTING_COUNTS_SQL = _LIVE_LISTINGS.format(
    start_test="effective_from_datetime < TIMESTAMP '2026-03-01 00:00:00'",
    address="coalesce(listing_address, '')",
    second="listingsourcealiasid",
) + """
SELECT customer AS customer_mls_set_id, listing_type, listing_postal_code, listing_count FROM per_customer
"""

TOTAL_LISTING_COUNTS_SQL = _LIVE_LISTINGS.format(
    start_test="effective_from_datetime <= TIMESTAMP '2026-03-01 00:00:00'",
    address="listing_address",
    second="listingagentofficedatasourceid",
) + """
SELECT substr(customer, 1, 1) AS customer_class, listing_type, listing_postal_code,
       CAST(sum(listing_count) AS BIGINT) AS listing_count
FROM per_customer GROUP BY 1, 2, 3
"""

CUSTOMER_MAP_SNAPSHOT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY orig_system_reference, orig_system, owner_table_id
        ORDER BY last_update_date_mst DESC, etl_create_date DESC, orig_system_ref_id DESC) AS rn
    FROM party_refs WHERE last_update_date_mst < TIMESTAMP '2026-03-02 00:00:00'
),
active AS (SELECT * FROM ranked WHERE rn = 1 AND status = 'A'),
party AS (
    SELECT owner_table_id AS party_id,
        max(CASE WHEN orig_system = 'CRM' THEN orig_system_reference END) AS crm_account_id,
        max(CASE WHEN orig_system IN ('LEGACY', 'LEGACY_OFFICE') THEN orig_system_reference END) AS legacy_customer_id,
        max(CASE WHEN orig_system = 'BILLING' THEN orig_system_reference END) AS billing_id,
        max(CASE WHEN orig_system = 'PROFILE' THEN orig_system_reference END) AS profile_id,
        count(*) FILTER (WHERE orig_system = 'MLS') AS mls_rows,
        greatest(max(last_update_date_mst), TIMESTAMP '1900-01-01') AS last_update_date_mst
    FROM active GROUP BY 1
),
mls AS (
    SELECT owner_table_id AS party_id, orig_system_reference AS mls_set_id, trim(attribute15) AS flag
    FROM active WHERE orig_system = 'MLS'
)
SELECT DATE '2026-03-01' AS snapshot_date, p.party_id, m.mls_set_id,
    CASE WHEN m.mls_set_id IS NULL THEN NULL
         WHEN m.flag IS NOT NULL AND m.flag <> '' THEN m.flag
         WHEN p.mls_rows = 1 THEN '1' ELSE '0' END AS is_primary,
    p.crm_account_id, p.legacy_customer_id, p.billing_id, p.profile_id, p.last_update_date_mst
FROM party p LEFT JOIN mls m USING (party_id)
"""

CUSTOMER_MLS_SETS_CURRENT_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY orig_system_reference
            ORDER BY last_update_date_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST,
                     orig_system_ref_id DESC NULLS LAST, status DESC NULLS LAST, attribute20 DESC NULLS LAST) AS rn
        FROM party_refs WHERE orig_system = 'MLS'
    ) WHERE rn = 1
)
SELECT a.orig_system_reference AS mls_set_id, a.owner_table_id AS party_id,
       CASE WHEN starts_with(a.orig_system_reference, 'A-') THEN 'agent'
            WHEN starts_with(a.orig_system_reference, 'O-') THEN 'office' END AS mlsset_type,
       a.status, a.attribute20 AS office_mls_set_id, o.owner_table_id AS office_party_id, a.last_update_date_mst
FROM cur a LEFT JOIN cur o ON a.attribute20 = o.orig_system_reference
"""

VISITOR_AGGREGATE_SQL = (
    _CLASSIFIED
    + """,
flagged AS (
    SELECT *,
        coalesce(pe IN ('0', '100'), false) AS gate,
        list_transform(string_split(lower(trim(post_event_list)), ','), lambda x: trim(x)) AS codes
    FROM classified
)
SELECT visit_date, visitor_id, visit_id, marketing_channel,
    CAST(count(*) AS BIGINT) AS hit_count,
    CAST(count(*) FILTER (WHERE pe = '0') AS BIGINT) AS page_view_count,
    CAST(count(*) FILTER (WHERE pe = '100') AS BIGINT) AS click_count,
    CAST(count(*) FILTER (WHERE pe = '0' AND page_type_group = 'ldp') AS BIGINT) AS ldp_view_count,
    CAST(count(*) FILTER (WHERE pe = '0' AND page_type_group = 'srp') AS BIGINT) AS srp_view_count,
    CAST(count(*) FILTER (WHERE gate AND len(list_intersect(codes, ['221', '224', '225', '226', '227', '228', '230', '20110'])) > 0) AS BIGINT) AS lead_hit_count,
    CAST(count(*) FILTER (WHERE gate AND list_contains(codes, '240')) AS BIGINT) AS sign_in_count,
    CAST(count(DISTINCT CASE WHEN gate AND list_contains(codes, '186') THEN lower(trim(post_evar87)) END) AS BIGINT) AS distinct_listing_count
FROM flagged
GROUP BY 1, 2, 3, 4
"""
)

APP_HIT_FACT_LOAD_SQL = (
    "WITH"
    + _LOOKUPS
    + """,
b AS (
    SELECT DISTINCT ON (etl_ztg_id) *,
        lower(trim(params__querystring__page)) AS pg,
        lower(trim(params__querystring__chnl)) AS ch
    FROM app_beacons
),
types AS (SELECT col_00 AS et_id, col_01, col_02 FROM lookup_newest WHERE lookup_name = 'event_type')
SELECT etl_ztg_id,
    CAST(to_timestamp(floor(TRY_CAST(params__querystring__tm AS DECIMAL(38, 3)) / 1000)) AT TIME ZONE 'UTC' AS TIMESTAMP)
        - INTERVAL 7 HOUR AS mst_datetime,
    lower(trim(params__querystring__visitor)) AS visitor_id,
    lower(trim(params__querystring__session)) AS visit_id,
    CASE WHEN pg IN ('ldp', 'ldp-nhplan') THEN 'ldp' WHEN pg = 'srp' THEN 'srp'
         WHEN pg = 'nfs' AND ch = 'rcsd' THEN 'ldp' ELSE 'others' END AS page_type_group,
    CASE WHEN ch IN ('fah', 'nhms', 'fcls') AND pg IS NOT NULL AND pg <> 'nfs' THEN 'for sale'
         WHEN ch = 'rnt' THEN 'for rent' WHEN ch = 'rcsd' THEN 'not for sale' ELSE 'others' END AS property_status,
    CASE WHEN ch = 'rcsd' THEN 'recently sold' WHEN ch = 'fcls' THEN 'foreclosure' WHEN ch = 'nhms' THEN 'new plan'
         ELSE 'not available' END AS property_status_sub,
    CASE WHEN length(trim(params__querystring__lid)) = 9 THEN params__querystring__lid END AS listing_id,
    CASE WHEN length(trim(params__querystring__lid)) = 10 THEN params__querystring__lid END AS mpr_id,
    coalesce(nullif(regexp_extract(params__querystring__adtsid, 'a.([0-9]+)', 1), ''),
             CASE WHEN regexp_full_match(trim(params__querystring__adtsid), '[0-9]+') THEN trim(params__querystring__adtsid) END
    ) AS agent_advertiser_id,
    params__querystring__ptnid AS event_type_id,
    t.col_01 AS event_type_group,
    t.col_02 AS event_type_description
FROM b LEFT JOIN types t ON b.params__querystring__ptnid = t.et_id
"""
)

TAGGED_CLICKS_SQL = (
    "WITH"
    + _LOOKUPS
    + """,
c AS (
    SELECT DISTINCT ON (etl_ztg_id) *, lower(params__querystring__ptnid) AS g,
        lower(params__querystring__pgvar) AS v, lower(params__querystring__chnl) AS h
    FROM tag_clicks
),
p AS (SELECT TRY_CAST(col_00 AS INTEGER) AS pattern_id, col_01 AS pattern FROM lookup_newest WHERE lookup_name = 'click_pattern'),
m AS (SELECT c.etl_ztg_id, p.pattern_id FROM c JOIN p ON regexp_matches(c.g, p.pattern))
SELECT c.etl_ztg_id,
    coalesce(
        CASE WHEN regexp_matches(g, 'print_dtl_sell_sp') THEN 589
             WHEN regexp_matches(g, 'result:photo|result:link') AND contains(v, 'srp-map') THEN 237
             WHEN contains(g, 'map-view') OR contains(g, 'list-view') THEN 363
             WHEN contains(g, 'srp_click') AND contains(h, 'new_community') THEN 508
             WHEN contains(g, 'page_view') AND contains(v, 'rate_table') THEN 615 END,
        m.pattern_id) AS ptnid,
    params__querystring__ptnid AS raw_ptnid,
    params__querystring__visitor AS visitor_id,
    params__querystring__session AS visit_id,
    strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS mst_datetime
FROM c LEFT JOIN m USING (etl_ztg_id)
"""
)

REFERENCE_SQL.update(
    {
        "customer_listing_counts": CUSTOMER_LISTING_COUNTS_SQL,
        "total_listing_counts": TOTAL_LISTING_COUNTS_SQL,
        "visitor_aggregate": VISITOR_AGGREGATE_SQL,
        "app_hit_fact_load": APP_HIT_FACT_LOAD_SQL,
        "tagged_clicks": TAGGED_CLICKS_SQL,
    }
)

_APP_BEACONS = (
    "WITH"
    + _LOOKUPS
    + """,
b AS (
    SELECT DISTINCT ON (etl_ztg_id) *,
        lower(trim(params__querystring__page)) AS pg,
        lower(trim(params__querystring__chnl)) AS ch,
        lower(trim(params__querystring__ptnid)) AS pt,
        CAST(to_timestamp(floor(TRY_CAST(params__querystring__tm AS DECIMAL(38, 3)) / 1000)) AT TIME ZONE 'UTC' AS TIMESTAMP)
            - INTERVAL 7 HOUR AS mst_datetime
    FROM app_beacons
),
classified AS (
    SELECT *, CAST(mst_datetime AS DATE) AS visit_date,
        lower(trim(params__querystring__visitor)) AS visitor_id,
        lower(trim(params__querystring__session)) AS visit_id,
        CASE WHEN pg IN ('ldp', 'ldp-nhplan') THEN 'ldp' WHEN pg = 'srp' THEN 'srp'
             WHEN pg = 'nfs' AND ch = 'rcsd' THEN 'ldp' ELSE 'others' END AS page_type_group,
        CASE WHEN ch IN ('fah', 'nhms', 'fcls') AND pg IS NOT NULL AND pg <> 'nfs' THEN 'for sale'
             WHEN ch = 'rnt' THEN 'for rent' WHEN ch = 'rcsd' THEN 'not for sale' ELSE 'others' END AS property_status
    FROM b WHERE mst_datetime IS NOT NULL
)
"""
)

APP_SUMMARY_SQL = _APP_BEACONS + """
SELECT visit_date, visitor_id, visit_id, page_type_group, property_status, CAST(count(*) AS BIGINT) AS page_view_count
FROM classified WHERE pt = '70'
GROUP BY ALL
"""

APP_VISIT_SUMMARY_SQL = _APP_BEACONS + """,
cal AS (
    SELECT CAST(col_00 AS DATE) AS cal_date, CAST(col_01 AS DATE) AS week_start, CAST(col_02 AS DATE) AS month_start
    FROM lookup_newest WHERE lookup_name = 'calendar'
)
SELECT visitor_id, visit_id, visit_date, week_start, month_start,
    min(mst_datetime) AS visit_start_time, max(mst_datetime) AS visit_end_time, CAST(count(*) AS BIGINT) AS event_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND page_type_group = 'srp') AS BIGINT) AS srp_pageview_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND page_type_group = 'ldp') AS BIGINT) AS ldp_pageview_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND property_status = 'not for sale') AS BIGINT) AS pdp_pageview_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND property_status = 'for sale') AS BIGINT) AS for_sale_pageview_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND property_status = 'for rent') AS BIGINT) AS for_rent_pageview_count,
    CAST(count(*) FILTER (WHERE pt = '70' AND property_status = 'others') AS BIGINT) AS others_pageview_count
FROM classified JOIN cal ON visit_date = cal_date
GROUP BY visitor_id, visit_id, visit_date, week_start, month_start
"""

CHANNEL_LEAD_ATTRIBUTION_SQL = "WITH va AS (" + VISITOR_AGGREGATE_SQL + """)
SELECT visit_date, marketing_channel, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE lead_hit_count > 0) AS BIGINT) AS converting_visits,
       CAST(count(*) FILTER (WHERE lead_hit_count > 0) AS DOUBLE) / count(*) AS conversion_rate
FROM va GROUP BY 1, 2
"""

PRODUCTS_CURRENT_SQL = (
    "WITH"
    + _LOOKUPS
    + """,
prod AS (
    SELECT *, try_strptime(col_04, '%Y-%m-%dT%H:%M:%S.%g%z') AS stamp
    FROM lookup_versions WHERE lookup_name = 'product'
),
newest_file AS (SELECT max(file_version) AS v FROM prod)
SELECT col_00 AS product_id, col_01 AS product_code,
    CASE WHEN lower(trim(col_02)) = 'true' THEN 'y' ELSE 'n' END AS is_active,
    CASE WHEN lower(trim(col_03)) = 'true' THEN 'y' ELSE 'n' END AS is_deleted,
    CASE WHEN file_version = (SELECT v FROM newest_file) THEN 'y' ELSE 'n' END AS is_current_file,
    CAST(stamp AT TIME ZONE 'UTC' AS TIMESTAMP) AS systemmodstamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY col_00 ORDER BY stamp DESC NULLS LAST, file_version DESC) AS rn FROM prod
) WHERE rn = 1
"""
)

CONTRACTS_CURRENT_SQL = (
    "WITH products AS ("
    + PRODUCTS_CURRENT_SQL
    + "), accounts AS ("
    + ACCOUNTS_CURRENT_SQL
    + """),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY systemmodstamp_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST, status DESC NULLS LAST,
                     price DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
        FROM contract_assets
    ) WHERE rn = 1
)
SELECT c.id AS asset_id, c.accountid AS account_id, c.product2id AS product_id, p.product_code,
    c.parent_asset__c AS parent_asset_id, c.status, c.quantity, c.price, c.systemmodstamp_mst AS systemmodstamp,
    a.account_name AS fulfill_to_account_name, a.cdh_party_id AS fulfill_to_party_id,
    CASE WHEN c.parent_asset__c IS NULL THEN c.accountid END AS sold_to_account_id,
    CASE WHEN c.parent_asset__c IS NULL THEN a.account_name END AS sold_to_account_name
FROM cur c LEFT JOIN accounts a ON c.accountid = a.account_id LEFT JOIN products p ON c.product2id = p.product_id
"""
)

DISTINCT_HITS_SQL = """
SELECT DISTINCT ON (etl_ztg_id) etl_ztg_id, post_cust_hit_datetime_mst, post_visid_high, post_visid_low, visit_num,
    etl_source_filename, year, month, day, hour
FROM web_hits
"""

APPROX_TOP_VIEWED_LISTINGS_SQL = (
    _CLASSIFIED
    + """,
counts AS (
    SELECT lower(trim(post_evar87)) AS listing_id, CAST(count(*) AS BIGINT) AS view_count
    FROM classified
    WHERE pe = '0' AND page_type_group = 'ldp' AND lower(trim(post_evar87)) IS NOT NULL AND lower(trim(post_evar87)) <> ''
    GROUP BY 1
)
SELECT listing_id, view_count, CAST(row_number() OVER (ORDER BY view_count DESC, listing_id) AS INTEGER) AS rank
FROM counts ORDER BY view_count DESC, listing_id LIMIT 100
"""
)

LISTING_IMPRESSIONS_SQL = r"""
WITH b AS (
    SELECT DISTINCT ON (etl_ztg_id) *, trim(params__querystring__ptnid) AS p,
        coalesce(replace(replace(params__querystring__turbo_active_lid, '[', ''), ']', '') <> '', false) AS turbo
    FROM app_beacons
),
items AS (
    SELECT etl_ztg_id, p, turbo, 'basic' AS list_name, unnest(string_split(replace(replace(params__querystring__basicoo_lid, '[', ''), ']', ''), ',')) AS item,
        generate_subscripts(string_split(replace(replace(params__querystring__basicoo_lid, '[', ''), ']', ''), ','), 1) AS item_position
    FROM b WHERE p IN ('186', '202') AND params__querystring__basicoo_lid IS NOT NULL
    UNION ALL
    SELECT etl_ztg_id, p, turbo, 'advantage', unnest(string_split(replace(replace(params__querystring__advantage_lid, '[', ''), ']', ''), ',')),
        generate_subscripts(string_split(replace(replace(params__querystring__advantage_lid, '[', ''), ']', ''), ','), 1)
    FROM b WHERE p IN ('186', '202') AND params__querystring__advantage_lid IS NOT NULL
    UNION ALL
    SELECT etl_ztg_id, p, turbo, 'turbo', unnest(string_split(replace(replace(params__querystring__turbo_active_lid, '[', ''), ']', ''), ',')),
        generate_subscripts(string_split(replace(replace(params__querystring__turbo_active_lid, '[', ''), ']', ''), ','), 1)
    FROM b WHERE p IN ('186', '202') AND params__querystring__turbo_active_lid IS NOT NULL
),
parsed AS (
    SELECT *, string_split(item, ':') AS f, len(string_split(item, ':')) AS n FROM items WHERE item <> ''
),
shaped AS (
    SELECT etl_ztg_id, p AS event_type_id, list_name, CAST(item_position AS INTEGER) AS item_position,
        CASE WHEN (p = '186' AND n = 4) OR (p = '202' AND turbo AND n IN (4, 5)) THEN f[1] END AS listing_id,
        CASE WHEN (p = '186' AND n = 4) OR (p = '202' AND turbo AND n IN (4, 5)) THEN f[2] END AS listing_rank,
        CASE WHEN (p = '186' AND n = 4) OR (p = '202' AND turbo AND n = 5) THEN f[3] END AS ad_types,
        CASE WHEN p = '202' AND turbo AND n = 5 THEN f[4] WHEN p = '202' AND turbo AND n = 4 THEN f[3] END AS campaign_id,
        CASE WHEN (p = '186' AND n = 4) OR (p = '202' AND turbo AND n IN (4, 5)) THEN f[n] END AS roles
    FROM parsed
    UNION ALL
    SELECT etl_ztg_id, p, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM b WHERE p IS NOT NULL AND p NOT IN ('186', '202')
)
SELECT *, nullif(regexp_extract(roles, 'a.([0-9]+)', 1), '') AS agent_id,
    nullif(regexp_extract(roles, 'o.([0-9]+)', 1), '') AS office_id,
    nullif(regexp_extract(roles, 'b.([0-9]+)', 1), '') AS broker_id
FROM shaped
"""

PARTY_HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE child AS (SELECT * FROM party_links WHERE relationship_code = 'CHILD_OF'),
cur AS (
    SELECT subject_id AS node, object_id AS parent FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id
            ORDER BY last_update_date_mst DESC, etl_create_date DESC, relationship_id DESC) AS rn FROM child
    ) WHERE rn = 1 AND status = 'A'
),
nodes AS (SELECT subject_id AS node FROM child UNION SELECT object_id FROM child),
walk(start, node, depth, seen, cyc) AS (
    SELECT node, node, 0, [node], false FROM nodes
    UNION ALL
    SELECT w.start, c.parent, w.depth + 1, list_append(w.seen, c.parent), list_contains(w.seen, c.parent)
    FROM walk w JOIN cur c ON w.node = c.node
    WHERE NOT w.cyc
),
ends AS (
    SELECT start, max(depth) AS depth, bool_or(cyc) AS cyc FROM walk GROUP BY start
)
SELECT e.start AS party_id,
    CASE WHEN e.cyc THEN NULL ELSE w.node END AS top_ancestor_id,
    CASE WHEN e.cyc THEN NULL ELSE CAST(e.depth AS INTEGER) END AS depth
FROM ends e JOIN walk w ON w.start = e.start AND w.depth = e.depth
"""

REFERENCE_SQL.update(
    {
        "app_summary": APP_SUMMARY_SQL,
        "app_visit_summary": APP_VISIT_SUMMARY_SQL,
        "channel_lead_attribution": CHANNEL_LEAD_ATTRIBUTION_SQL,
        "distinct_hits": DISTINCT_HITS_SQL,
        "approx_top_viewed_listings": APPROX_TOP_VIEWED_LISTINGS_SQL,
        "listing_impressions": LISTING_IMPRESSIONS_SQL,
    }
)

CUSTOMER_HIERARCHY_SNAPSHOT_SQL = """
WITH refs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY orig_system_reference, orig_system, owner_table_id
            ORDER BY last_update_date_mst DESC, etl_create_date DESC, orig_system_ref_id DESC) AS rn
        FROM party_refs WHERE orig_system = 'MLS' AND last_update_date_mst < TIMESTAMP '2026-03-02 00:00:00'
    ) WHERE rn = 1 AND status = 'A'
),
links AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY subject_id ORDER BY last_update_date_mst DESC, etl_create_date DESC, relationship_id DESC) AS rn
        FROM party_links WHERE relationship_code = 'CHILD_OF' AND last_update_date_mst < TIMESTAMP '2026-03-02 00:00:00'
    ) WHERE rn = 1 AND status = 'A'
),
parties AS (
    SELECT party_id, split_part(advertiser_id, '.', 1) AS adv, customer_type, last_update_date_mst AS t FROM (
        SELECT *, row_number() OVER (
            PARTITION BY party_id
            ORDER BY last_update_date_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST, party_name NULLS LAST,
                     advertiser_id NULLS LAST, sf_account_id NULLS LAST, status NULLS LAST) AS rn
        FROM party_changes WHERE last_update_date_mst < TIMESTAMP '2026-03-02 00:00:00'
    ) WHERE rn = 1
),
agents AS (SELECT * FROM refs WHERE starts_with(orig_system_reference, 'A-')),
offices AS (SELECT * FROM refs WHERE starts_with(orig_system_reference, 'O-')),
rows_ AS (
    SELECT a.orig_system_reference AS agent_mls_set_id, a.owner_table_id AS agent_party_id,
        o.orig_system_reference AS office_mls_set_id, o.owner_table_id AS office_party_id,
        l.object_id AS broker_party_id,
        a.last_update_date_mst AS t_agent, o.last_update_date_mst AS t_office, l.last_update_date_mst AS t_link
    FROM offices o LEFT JOIN agents a ON a.attribute20 = o.orig_system_reference
    LEFT JOIN links l ON l.subject_id = o.owner_table_id
    WHERE a.owner_table_id IS NOT NULL OR l.object_id IS NOT NULL
)
SELECT DATE '2026-03-01' AS snapshot_date, r.agent_mls_set_id, r.agent_party_id, pa.adv AS agent_advertiser_id,
    r.office_mls_set_id, r.office_party_id, po.adv AS office_advertiser_id, r.broker_party_id, pb.adv AS broker_advertiser_id,
    pb.customer_type AS broker_type,
    max(greatest(coalesce(r.t_agent, TIMESTAMP '1900-01-01'), coalesce(r.t_office, TIMESTAMP '1900-01-01'),
                 coalesce(r.t_link, TIMESTAMP '1900-01-01'), coalesce(pa.t, TIMESTAMP '1900-01-01'),
                 coalesce(po.t, TIMESTAMP '1900-01-01'), coalesce(pb.t, TIMESTAMP '1900-01-01'))) AS last_update_date_mst
FROM rows_ r
LEFT JOIN parties pa ON pa.party_id = r.agent_party_id
LEFT JOIN parties po ON po.party_id = r.office_party_id
LEFT JOIN parties pb ON pb.party_id = r.broker_party_id
GROUP BY ALL
"""

PROPERTIES_LATEST_BUILD_SQL = """
WITH hist AS (
    SELECT DISTINCT TRY_CAST(propertydimkey AS DECIMAL(38, 0)) AS k FROM property_changes
    WHERE effective_to_datetime_mst < TIMESTAMP '9999-01-01'
),
ranked AS (
    SELECT * FROM (
        SELECT *, TRY_CAST(propertydimkey AS DECIMAL(38, 0)) AS k, row_number() OVER (
            PARTITION BY propertyid ORDER BY TRY_CAST(propertydimkey AS DECIMAL(38, 0)) DESC NULLS LAST,
                                             etl_create_date DESC NULLS LAST) AS rn
        FROM property_changes
    ) WHERE rn = 1
)
SELECT propertydimkey AS property_dim_key, propertyid AS property_id,
    TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
    propertypostalcode AS property_postal_code, effective_from_datetime_mst AS mst_effective_from_datetime,
    effective_to_datetime_mst AS mst_effective_to_datetime, 'latest' AS bucket, '9999' AS year
FROM ranked WHERE effective_to_datetime_mst >= TIMESTAMP '9999-01-01' AND k NOT IN (SELECT k FROM hist WHERE k IS NOT NULL)
"""

LISTINGS_LATEST_BUILD_SQL = (
    "WITH props AS ("
    + PROPERTIES_LATEST_BUILD_SQL
    + "), geo AS ("
    + GEOGRAPHY_FLATTEN_SQL
    + """),
hist AS (
    SELECT DISTINCT TRY_CAST(listingdimkey AS DECIMAL(38, 0)) AS k FROM listing_changes
    WHERE effective_to_datetime < TIMESTAMP '9999-01-01'
),
ranked AS (
    SELECT * FROM (
        SELECT *, TRY_CAST(listingdimkey AS DECIMAL(38, 0)) AS k, row_number() OVER (
            PARTITION BY listingid ORDER BY TRY_CAST(listingdimkey AS DECIMAL(38, 0)) DESC NULLS LAST,
                modified_created_datetime DESC, etl_create_date DESC, effective_to_datetime) AS rn
        FROM listing_changes
    ) WHERE rn = 1
)
SELECT listingdimkey AS listing_dim_key, listingid AS listing_id, propertyid AS property_id,
    lower(listingstatus) AS listing_status, listingtype AS listing_type, lower(listingaddress) AS listing_address,
    listingcity AS listing_city, listingpostalcode AS listing_postal_code,
    listingagentofficedatasourceid AS mls_id, listingsourcealiasid AS mls_property_id,
    upper('A-' || trim(listingagentofficedatasourceid) || '-' || trim(listingagentsourcealiasid)) AS listing_agent_mls_set_id,
    upper('O-' || trim(listingagentofficedatasourceid) || '-' || trim(listingofficesourcealiasid)) AS listing_office_mls_set_id,
    CASE WHEN isdisplayed = '1' THEN 'y' ELSE 'n' END AS is_displayed,
    listing_current_price_double AS listing_current_price,
    effective_from_datetime AS mst_effective_from_datetime, effective_to_datetime AS mst_effective_to_datetime,
    modified_created_datetime AS mst_modified_created_datetime,
    p.latitude, p.longitude, g.county_name, g.state_name, 'latest' AS bucket, '9999' AS year
FROM ranked r
LEFT JOIN props p ON r.propertyid = p.property_id
LEFT JOIN geo g ON r.listingpostalcode = g.postal_code
WHERE r.effective_to_datetime >= TIMESTAMP '9999-01-01' AND r.k NOT IN (SELECT k FROM hist WHERE k IS NOT NULL)
"""
)

DAILY_KPI_ROLLUP_SQL = (
    "WITH web AS ("
    + HIT_VALIDITY_KEYS_SQL.replace("visit_page_num AS visit_page_number,", "visit_page_num AS visit_page_number, post_page_event,")
    + "), app AS ("
    + APP_SUMMARY_SQL
    + "), leads AS ("
    + LEADS_DEDUPE_LOAD_SQL
    + """),
w AS (
    SELECT visit_date AS day, count(DISTINCT visit_id) AS web_visits, count(DISTINCT visitor_id) AS web_visitors,
        count(*) FILTER (WHERE trim(lower(post_page_event)) = '0') AS web_page_views
    FROM web GROUP BY 1
),
a AS (SELECT visit_date AS day, sum(page_view_count) AS app_page_views FROM app GROUP BY 1),
l AS (SELECT try_strptime(mst_submit_date, '%Y%m%d')::DATE AS day, count(*) AS leads FROM leads GROUP BY 1),
days AS (SELECT day FROM w UNION SELECT day FROM a UNION SELECT day FROM l)
SELECT d.day, CAST(coalesce(w.web_visits, 0) AS BIGINT) AS web_visits, CAST(coalesce(w.web_visitors, 0) AS BIGINT) AS web_visitors,
    CAST(coalesce(w.web_page_views, 0) AS BIGINT) AS web_page_views, CAST(coalesce(a.app_page_views, 0) AS BIGINT) AS app_page_views,
    CAST(coalesce(l.leads, 0) AS BIGINT) AS leads
FROM days d LEFT JOIN w USING (day) LEFT JOIN a USING (day) LEFT JOIN l USING (day)
WHERE d.day BETWEEN DATE '2026-02-20' AND DATE '2026-04-10'
"""
)

PENDING_SOURCE_DAYS_SQL = """
WITH days AS (
    SELECT 'web_hits' AS feed, year || month || day AS source_day, count(DISTINCT hour) AS hour_count, count(*) AS row_count FROM web_hits GROUP BY 1, 2
    UNION ALL
    SELECT 'app_beacons', year || month || day, count(DISTINCT hour), count(*) FROM app_beacons GROUP BY 1, 2
    UNION ALL
    SELECT 'tag_clicks', year || month || day, count(DISTINCT hour), count(*) FROM tag_clicks GROUP BY 1, 2
),
pending AS (
    SELECT * FROM days
    WHERE hour_count = 24 AND source_day >= '20260209' AND source_day < '20260410'
      AND source_day NOT BETWEEN '20260301' AND '20260307'
)
SELECT feed, source_day, CAST(hour_count AS BIGINT) AS hour_count, CAST(row_count AS BIGINT) AS row_count,
    CAST(row_number() OVER (PARTITION BY feed ORDER BY source_day DESC) AS INTEGER) AS recency_rank
FROM pending
"""

HOURLY_COMPLETENESS_REPORT_SQL = (
    "WITH"
    + _LOOKUPS
    + """,
cal AS (
    SELECT CAST(col_00 AS DATE) AS day FROM lookup_newest
    WHERE lookup_name = 'calendar' AND CAST(col_00 AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'
    UNION
    SELECT CAST(range AS DATE) FROM range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)
),
feeds AS (
    SELECT 'web_hits' AS feed, strptime(year || month || day, '%Y%m%d')::DATE AS day, count(DISTINCT hour) AS h, count(*) AS n FROM web_hits GROUP BY 1, 2
    UNION ALL
    SELECT 'app_beacons', strptime(year || month || day, '%Y%m%d')::DATE, count(DISTINCT hour), count(*) FROM app_beacons GROUP BY 1, 2
    UNION ALL
    SELECT 'tag_clicks', strptime(year || month || day, '%Y%m%d')::DATE, count(DISTINCT hour), count(*) FROM tag_clicks GROUP BY 1, 2
),
names AS (SELECT unnest(['web_hits', 'app_beacons', 'tag_clicks']) AS feed)
SELECT n.feed, c.day, CAST(coalesce(f.h, 0) AS BIGINT) AS hour_count, CAST(coalesce(f.n, 0) AS BIGINT) AS row_count,
    coalesce(f.h, 0) = 24 AS complete
FROM names n CROSS JOIN cal c LEFT JOIN feeds f ON f.feed = n.feed AND f.day = c.day
"""
)

RECONCILE_RAW_TO_PROCESSED_SQL = """
WITH w AS (SELECT * FROM web_hits WHERE year || month || day BETWEEN '20260313' AND '20260317'),
raw AS (
    SELECT etl_source_filename, any_value(hour) AS file_hour,
        count(*) FILTER (WHERE etl_ztg_id IS NOT NULL AND post_cust_hit_datetime_mst IS NOT NULL) AS raw_count
    FROM w GROUP BY 1
),
proc AS (
    SELECT etl_source_filename, count(*) AS processed_count FROM (
        SELECT DISTINCT ON (etl_ztg_id) * FROM w WHERE exclude_hit = '0' AND hit_source IN ('1', '2')
    ) GROUP BY 1
)
SELECT r.etl_source_filename, r.file_hour, CAST(r.raw_count AS BIGINT) AS raw_count,
    CAST(coalesce(p.processed_count, 0) AS BIGINT) AS processed_count,
    CAST(r.raw_count - coalesce(p.processed_count, 0) AS DOUBLE) / nullif(r.raw_count, 0) AS raw_gap,
    CASE WHEN coalesce(p.processed_count, 0) > 0 THEN CAST(r.raw_count - p.processed_count AS DOUBLE) / p.processed_count END AS processed_gap
FROM raw r LEFT JOIN proc p USING (etl_source_filename)
"""

ASSET_ROOT_RESOLUTION_SQL = """
WITH RECURSIVE cur AS (
    SELECT id AS node, parent_asset__c AS parent FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY systemmodstamp_mst DESC NULLS LAST, etl_create_date DESC NULLS LAST,
                status DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
        FROM contract_assets
    ) WHERE rn = 1
),
edges AS (SELECT c.node, c.parent FROM cur c JOIN cur p ON c.parent = p.node),
walk(start, node, depth, seen, cyc) AS (
    SELECT node, node, 0, [node], false FROM cur
    UNION ALL
    SELECT w.start, e.parent, w.depth + 1, list_append(w.seen, e.parent), list_contains(w.seen, e.parent)
    FROM walk w JOIN edges e ON w.node = e.node WHERE NOT w.cyc
),
ends AS (SELECT start, max(depth) AS depth, bool_or(cyc) AS cyc FROM walk GROUP BY start),
tops AS (SELECT e.start, w.node AS root, e.depth, e.cyc FROM ends e JOIN walk w ON w.start = e.start AND w.depth = e.depth)
SELECT t.start AS asset_id,
    CASE WHEN t.cyc THEN NULL ELSE t.root END AS root_asset_id,
    CASE WHEN t.cyc THEN NULL ELSE CAST(t.depth AS INTEGER) END AS depth,
    CASE WHEN NOT t.cyc AND c.parent IS NOT NULL AND c.parent NOT IN (SELECT node FROM cur) THEN 'y' ELSE 'n' END AS orphan
FROM tops t JOIN cur c ON c.node = t.root
"""

REFERENCE_SQL.update(
    {
        "properties_latest_build": PROPERTIES_LATEST_BUILD_SQL,
        "listings_latest_build": LISTINGS_LATEST_BUILD_SQL,
        "daily_kpi_rollup": DAILY_KPI_ROLLUP_SQL,
        "pending_source_days": PENDING_SOURCE_DAYS_SQL,
        "hourly_completeness_report": HOURLY_COMPLETENESS_REPORT_SQL,
        "reconcile_raw_to_processed": RECONCILE_RAW_TO_PROCESSED_SQL,
    }
)

LISTING_ENGAGEMENT_DAILY_SQL = (
    "WITH flags AS ("
    + HIT_EVENT_FLAGS_SQL
    + "), keys AS ("
    + HIT_VALIDITY_KEYS_SQL.replace("visit_page_num AS visit_page_number,", "visit_page_num AS visit_page_number, post_page_event,")
    + "), imps AS ("
    + LISTING_IMPRESSIONS_SQL
    + "), fact AS ("
    + APP_HIT_FACT_LOAD_SQL
    + "), leads AS ("
    + LEADS_DEDUPE_LOAD_SQL
    + "), cur AS ("
    + LISTINGS_LATEST_BUILD_SQL
    + """),
w AS (
    SELECT f.persist_listing_id AS listing_id, k.visit_date AS day, count(*) AS web_views
    FROM keys k JOIN flags f USING (etl_ztg_id)
    WHERE trim(lower(k.post_page_event)) = '0' AND f.persist_listing_id IS NOT NULL GROUP BY 1, 2
),
a AS (
    SELECT i.listing_id, CAST(fa.mst_datetime AS DATE) AS day, count(*) AS app_impressions
    FROM imps i JOIN fact fa USING (etl_ztg_id)
    WHERE i.listing_id IS NOT NULL AND fa.mst_datetime IS NOT NULL GROUP BY 1, 2
),
l AS (
    SELECT listing_id, try_strptime(mst_submit_date, '%Y%m%d')::DATE AS day, count(*) AS leads
    FROM leads WHERE listing_id IS NOT NULL AND try_strptime(mst_submit_date, '%Y%m%d') IS NOT NULL GROUP BY 1, 2
),
k AS (SELECT listing_id, day FROM w UNION SELECT listing_id, day FROM a UNION SELECT listing_id, day FROM l)
SELECT k.listing_id, k.day, CAST(coalesce(w.web_views, 0) AS BIGINT) AS web_views,
    CAST(coalesce(a.app_impressions, 0) AS BIGINT) AS app_impressions, CAST(coalesce(l.leads, 0) AS BIGINT) AS leads,
    c.listing_status AS current_status
FROM k LEFT JOIN w USING (listing_id, day) LEFT JOIN a USING (listing_id, day) LEFT JOIN l USING (listing_id, day)
LEFT JOIN cur c ON c.listing_id = k.listing_id
"""
)

AGENT_PERFORMANCE_SUMMARY_SQL = (
    "WITH hier AS ("
    + CUSTOMER_HIERARCHY_SNAPSHOT_SQL
    + "), clc AS ("
    + CUSTOMER_LISTING_COUNTS_SQL
    + "), leads AS ("
    + LEADS_DEDUPE_LOAD_SQL
    + "), roles AS ("
    + HIT_ROLE_IDS_SQL
    + "), keys AS ("
    + HIT_VALIDITY_KEYS_SQL.replace("visit_page_num AS visit_page_number,", "visit_page_num AS visit_page_number, post_page_event,")
    + """),
agents AS (SELECT DISTINCT agent_mls_set_id, agent_advertiser_id FROM hier WHERE agent_mls_set_id IS NOT NULL),
live AS (SELECT customer_mls_set_id, sum(listing_count) AS n FROM clc GROUP BY 1),
lc AS (SELECT agent_id, count(*) AS n FROM leads WHERE agent_id IS NOT NULL GROUP BY 1),
views AS (
    SELECT r.agent_advertiser_id, count(*) AS n FROM roles r JOIN keys k USING (etl_ztg_id)
    WHERE trim(lower(k.post_page_event)) = '0' AND r.agent_advertiser_id IS NOT NULL GROUP BY 1
)
SELECT a.agent_mls_set_id, a.agent_advertiser_id,
    CAST(coalesce(live.n, 0) AS BIGINT) AS live_listings, CAST(coalesce(lc.n, 0) AS BIGINT) AS leads,
    CAST(coalesce(views.n, 0) AS BIGINT) AS web_views
FROM agents a
LEFT JOIN live ON live.customer_mls_set_id = a.agent_mls_set_id
LEFT JOIN lc ON lc.agent_id = a.agent_advertiser_id
LEFT JOIN views ON views.agent_advertiser_id = a.agent_advertiser_id
"""
)


def _like_any(col: str, subs) -> str:
    return "(" + " OR ".join(f"{col} LIKE '%{s}%'" for s in subs) + ")"


def _click_type_case() -> str:
    from ridgeline.functions.rules import CLICK_TYPE_RULES

    branches = []
    for type_id, tags, pgvars, adtyps, chnls in CLICK_TYPE_RULES:
        parts = [_like_any("g", tags)]
        if pgvars:
            parts.append(_like_any("v", pgvars))
        if adtyps:
            parts.append(_like_any("t", adtyps))
        if chnls:
            parts.append(_like_any("h", chnls))
        branches.append(f"WHEN {' AND '.join(parts)} THEN {type_id}")
    return "CASE " + " ".join(branches) + " END"


TAGGED_EVENTS_SQL = f"""
WITH c AS (
    SELECT DISTINCT ON (etl_ztg_id) *, lower(params__querystring__ptnid) AS g, lower(params__querystring__pgvar) AS v,
        lower(params__querystring__adtyp) AS t, lower(params__querystring__chnl) AS h
    FROM tag_clicks
)
SELECT etl_ztg_id, CAST({_click_type_case()} AS INTEGER) AS ptnid, params__querystring__ptnid AS raw_ptnid,
    params__querystring__visitor AS visitor_id, params__querystring__session AS visit_id,
    params__querystring__page AS page_type, params__querystring__pgvar AS page_variance_id,
    params__querystring__chnl AS channel_id, params__querystring__adtyp AS ad_type, params__querystring__lid AS listing_id,
    strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS mst_datetime
FROM c
"""

WEB_HIT_DAILY_LOAD_SQL = """
WITH complete AS (SELECT year, month, day FROM web_hits GROUP BY ALL HAVING count(DISTINCT hour) = 24),
v AS (
    SELECT DISTINCT ON (etl_ztg_id) * FROM web_hits JOIN complete USING (year, month, day)
    WHERE exclude_hit = '0' AND hit_source IN ('1', '2')
)
SELECT year || month || day AS event_date, CAST(count(*) AS BIGINT) AS hit_count,
    min(post_cust_hit_datetime_mst) AS first_event, max(post_cust_hit_datetime_mst) AS last_event
FROM v GROUP BY 1
"""

LOAD_DAYS_RANGE_SQL = """
WITH complete AS (
    SELECT year || month || day AS source_day FROM web_hits
    WHERE year || month || day BETWEEN '20260305' AND '20260326'
    GROUP BY 1 HAVING count(DISTINCT hour) = 24 ORDER BY 1 DESC LIMIT 9
),
v AS (
    SELECT DISTINCT ON (etl_ztg_id) *, year || month || day AS source_day FROM web_hits
    WHERE exclude_hit = '0' AND hit_source IN ('1', '2') AND year || month || day IN (SELECT source_day FROM complete)
)
SELECT source_day, CAST(count(*) AS BIGINT) AS row_count FROM v GROUP BY 1
"""

REFERENCE_SQL.update(
    {
        "listing_engagement_daily": LISTING_ENGAGEMENT_DAILY_SQL,
        "agent_performance_summary": AGENT_PERFORMANCE_SUMMARY_SQL,
        "tagged_events": TAGGED_EVENTS_SQL,
        "web_hit_daily_load": WEB_HIT_DAILY_LOAD_SQL,
        "load_days_range": LOAD_DAYS_RANGE_SQL,
    }
)

VISITOR_IDENTITY_COMPONENTS_SQL = (
    "WITH RECURSIVE"
    + _VALID
    + """,
links AS (
    SELECT DISTINCT post_visid_high || '-' || post_visid_low AS node, nullif(trim(post_evar68), '') AS attr
    FROM valid WHERE post_visid_high || '-' || post_visid_low IS NOT NULL
),
edges AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM links a JOIN links b ON a.attr = b.attr),
reach(node, other) AS (
    SELECT DISTINCT node, node FROM links
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node),
sizes AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1),
members AS (
    SELECT c.component_id, count(DISTINCT l.attr) AS member_count
    FROM comp c JOIN links l ON l.node = c.node WHERE l.attr IS NOT NULL GROUP BY 1
)
SELECT c.node AS visitor_id, c.component_id, CAST(s.component_size AS BIGINT) AS component_size,
    CAST(coalesce(m.member_count, 0) AS BIGINT) AS member_count
FROM comp c JOIN sizes s USING (component_id) LEFT JOIN members m USING (component_id)
"""
)

REFERENCE_SQL["visitor_identity_components"] = VISITOR_IDENTITY_COMPONENTS_SQL

REPARTITION_BY_EVENT_TIME_SQL = """
SELECT etl_ztg_id, post_cust_hit_datetime_mst,
    strftime(post_cust_hit_datetime_mst, '%Y') AS year, strftime(post_cust_hit_datetime_mst, '%m') AS month,
    strftime(post_cust_hit_datetime_mst, '%d') AS day, strftime(post_cust_hit_datetime_mst, '%H') AS hour
FROM web_hits
WHERE strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') >= TIMESTAMP '2026-03-10 00:00:00'
  AND strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') < TIMESTAMP '2026-03-12 00:00:00'
"""

REPARTITION_BY_SOURCE_PATH_SQL = """
SELECT etl_ztg_id, etl_source_filename,
    CASE WHEN regexp_matches(etl_source_filename, '(^|/)year=') THEN regexp_extract(etl_source_filename, '(^|/)year=([^/]*)', 2) END AS year,
    CASE WHEN regexp_matches(etl_source_filename, '(^|/)month=') THEN regexp_extract(etl_source_filename, '(^|/)month=([^/]*)', 2) END AS month,
    CASE WHEN regexp_matches(etl_source_filename, '(^|/)day=') THEN regexp_extract(etl_source_filename, '(^|/)day=([^/]*)', 2) END AS day,
    CASE WHEN regexp_matches(etl_source_filename, '(^|/)hour=') THEN regexp_extract(etl_source_filename, '(^|/)hour=([^/]*)', 2) END AS hour
FROM web_hits
"""

REFERENCE_SQL.update(
    {
        "repartition_by_event_time": REPARTITION_BY_EVENT_TIME_SQL,
        "repartition_by_source_path": REPARTITION_BY_SOURCE_PATH_SQL,
    }
)

LEAD_LISTING_AS_OF_SQL = (
    "WITH leads AS ("
    + LEADS_DEDUPE_LOAD_SQL
    + "), versions AS ("
    + LISTING_VERSION_DEDUPE_SQL
    + """), kept AS (
    SELECT DISTINCT ON (listing_dim_key) v.*, lower(c.listingstatus) AS listing_status,
        upper('A-' || trim(c.listingagentofficedatasourceid) || '-' || trim(c.listingagentsourcealiasid)) AS listing_agent_mls_set_id,
        CASE WHEN c.isdisplayed = '1' THEN 'y' ELSE 'n' END AS is_displayed,
        c.listing_current_price_double AS listing_current_price
    FROM versions v JOIN listing_changes c
      ON CAST(c.listingdimkey AS DECIMAL(38, 0))::VARCHAR = v.listing_dim_key AND c.listingid = v.listing_id
     AND c.effective_from_datetime = v.mst_effective_from_datetime AND c.effective_to_datetime = v.mst_effective_to_datetime
     AND c.etl_create_date = v.etl_create_date AND c.modified_created_datetime = v.mst_modified_created_datetime
), numbered AS (SELECT *, row_number() OVER () AS n FROM leads),
best AS (
    SELECT n, max(listing_dim_key::DECIMAL(38, 0))::VARCHAR AS listing_dim_key
    FROM numbered l JOIN kept v ON l.listing_id = v.listing_id
     AND v.mst_effective_from_datetime <= l.mst_submit_datetime AND l.mst_submit_datetime < v.mst_effective_to_datetime
    GROUP BY n
)
SELECT l.* EXCLUDE (n), best.listing_dim_key, listing_status, listing_agent_mls_set_id, is_displayed, listing_current_price
FROM numbered l LEFT JOIN best USING (n) LEFT JOIN kept ON kept.listing_dim_key = best.listing_dim_key
"""
)

VERSION_LOG_AUDIT_SQL = """
WITH versions AS (
    SELECT DISTINCT 'listing' AS log, listingid AS entity_id, listingdimkey AS k, effective_from_datetime AS s, effective_to_datetime AS e FROM listing_changes
    UNION ALL
    SELECT DISTINCT 'property', propertyid, propertydimkey, effective_from_datetime_mst, effective_to_datetime_mst FROM property_changes
), swept AS (
    SELECT *, max(e) OVER (PARTITION BY log, entity_id ORDER BY s, e, CAST(k AS DECIMAL(38, 0)) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
        count(*) OVER (PARTITION BY log, entity_id, k) AS same_key,
        row_number() OVER (PARTITION BY log, entity_id, k) AS nth
    FROM versions
)
SELECT log, entity_id, count(*) AS version_count,
    greatest(count(*) FILTER (e >= TIMESTAMP '9999-01-01') - 1, 0) AS extra_open,
    count(*) FILTER (same_key > 1 AND nth = 1) AS split_keys,
    count(*) FILTER (e < s) AS reversed,
    count(*) FILTER (s < before) AS "overlaps",
    count(*) FILTER (s > before) AS gaps
FROM swept GROUP BY log, entity_id
HAVING extra_open + split_keys + reversed + "overlaps" + gaps > 0
"""

RELATED_LISTINGS_SQL = (
    "WITH keys AS ("
    + HIT_VALIDITY_KEYS_SQL
    + "), flags AS ("
    + HIT_EVENT_FLAGS_SQL
    + "), latest AS ("
    + LISTINGS_LATEST_BUILD_SQL
    + """), crawlers AS (
    SELECT visitor_id FROM keys GROUP BY visitor_id HAVING count(*) >= 0.05 * (SELECT count(*) FROM keys)
), page_views AS (SELECT DISTINCT etl_ztg_id FROM web_hits WHERE trim(post_page_event) = '0'),
views AS (
    SELECT DISTINCT visit_id, persist_listing_id AS id
    FROM keys JOIN flags USING (etl_ztg_id) JOIN page_views USING (etl_ztg_id)
    WHERE persist_listing_id <> '' AND visitor_id NOT IN (FROM crawlers)
), visits AS (SELECT id, count(*) AS n FROM views GROUP BY id),
pairs AS (
    SELECT a.id AS listing_id, b.id AS related_listing_id, count(*) AS shared_visits
    FROM views a JOIN views b ON a.visit_id = b.visit_id AND a.id <> b.id
    WHERE b.id IN (SELECT listing_id FROM latest) GROUP BY ALL
), ranked AS (
    SELECT p.*, shared_visits / (v.n + w.n - shared_visits) AS similarity,
        row_number() OVER (PARTITION BY listing_id ORDER BY shared_visits DESC, v.n + w.n - shared_visits, related_listing_id) AS rank
    FROM pairs p JOIN visits v ON v.id = listing_id JOIN visits w ON w.id = related_listing_id
)
FROM ranked WHERE rank <= 10
"""
)

REFERENCE_SQL |= {
    "lead_listing_as_of": LEAD_LISTING_AS_OF_SQL,
    "version_log_audit": VERSION_LOG_AUDIT_SQL,
    "related_listings": RELATED_LISTINGS_SQL,
}

HIT_BROWSER_LABELS_SQL = (
    "WITH keys AS ("
    + HIT_VALIDITY_KEYS_SQL
    + "), lookups AS ("
    + LOOKUP_REFRESH_SQL
    + """), hits AS (SELECT DISTINCT etl_ztg_id, browser FROM web_hits)
SELECT k.etl_ztg_id, h.browser AS browser_id, lower(trim(b.value_1, ' ')) AS browser_name, lower(trim(t.value_1, ' ')) AS browser_type
FROM keys k JOIN hits h USING (etl_ztg_id)
LEFT JOIN lookups b ON b.lookup_name = 'browser' AND b.id = h.browser
LEFT JOIN lookups t ON t.lookup_name = 'browser_type' AND t.id = h.browser
"""
)

WEB_PAGE_TRAFFIC_SQL = (
    "WITH lookups AS ("
    + LOOKUP_REFRESH_SQL
    + "), names AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{k}', '{v}')" for k, v in rules.CHANNEL_NAMES.items())
    + """) AS t(id, name)), hits AS (
    SELECT DISTINCT ON (etl_ztg_id) * FROM web_hits
    WHERE exclude_hit = '0' AND hit_source NOT IN ('5', '7', '8', '9') AND post_channel NOT IN ('core-ios', 'core-android', 'core-windows')
      AND (post_mobileappid IS NULL OR post_mobileappid = '')
)
SELECT year || month || day AS event_date, post_visid_high || '-' || post_visid_low AS visitor_id,
    post_visid_high || '-' || post_visid_low || '-' || visit_num AS visit_id, post_pagename AS page, post_prop40 AS page_type,
    coalesce(n.name, 'unknown') AS traffic_source, va_closer_detail AS closer_detail, mobile_id, m.value_1 AS manufacturer,
    m.value_3 AS device_type, m.value_4 AS operating_system, post_channel AS channel,
    count(*) FILTER (post_page_event = '0') AS page_view_count
FROM hits LEFT JOIN names n ON n.id = lower(trim(va_closer_id, ' '))
LEFT JOIN lookups m ON m.lookup_name = 'mobile_attributes' AND m.id = mobile_id
GROUP BY ALL
"""
)

REFERENCE_SQL |= {"hit_browser_labels": HIT_BROWSER_LABELS_SQL, "web_page_traffic": WEB_PAGE_TRAFFIC_SQL}
