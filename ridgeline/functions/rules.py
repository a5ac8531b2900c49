"""Rule vocabularies of the clickstream classification.

Values that must match the upstream tagging plan are listed here plainly,
in natural order, so a rule change is a data change.
"""

# Marketing channel names by last/first-touch id 1..20.
CHANNEL_NAMES = {
    "1": "owned sites",
    "2": "paid search",
    "3": "organic search",
    "4": "display",
    "5": "email",
    "6": "direct (typed/bookmarked)",
    "7": "session refresh",
    "8": "owned social",
    "9": "referring domains",
    "10": "push notifications",
    "11": "affiliates",
    "12": "other campaigns",
    "13": "partner",
    "14": "paid social",
    "15": "public relations",
    "16": "content syndication",
    "17": "vanity url",
    "18": "owned cross platform",
    "19": "rich media",
    "20": "partner network sites",
}

# Channel groupings of the last-touch id: (ids, label) rules in order, then the rest.
CORPORATE_VIEW = [
    (["2", "4", "11", "12", "14", "16", "19"], "total paid"),
    (["3"], "organic search"),
    (["5"], "email"),
    (["6"], "direct"),
    (["8"], "owned social"),
]
CORPORATE_VIEW_REST = "others"
KPI_CHANNEL_VIEW = [
    (["2", "4", "11", "12", "16", "19"], "total paid"),
    (["3"], "organic search"),
    (["5"], "email"),
    (["6"], "direct"),
    (["8"], "owned social"),
]
KPI_CHANNEL_VIEW_REST = "others"
MARKETING_CHANNEL_GROUP = [
    (["2", "4", "11", "12", "13", "14", "16", "19"], "total paid"),
    (["15", "17"], "others"),
]
MARKETING_CHANNEL_GROUP_REST = "total non-paid"
PAID_VS_ORGANIC = [
    (["2", "4", "11", "12", "14", "16", "19"], "paid"),
    (["13", "15"], "others"),
]
PAID_VS_ORGANIC_REST = "organic"

# Event codes of the hit event list.
EVENT_FLAGS = {
    "social_share": "253",
    "sign_up": "239",
    "sign_in": "240",
    "sign_out": "241",
    "saved_item": "251",
    "lead_221": "221",
    "lead_224": "224",
    "lead_225": "225",
    "lead_226": "226",
    "lead_227": "227",
    "lead_228": "228",
    "lead_230": "230",
    "lead_20110": "20110",
}
LEAD_FLAGS = [k for k in EVENT_FLAGS if k.startswith("lead_")]
LISTING_VIEW_CODE = "186"
MASTER_PROPERTY_VIEW_CODE = "187"

# Page type groups by normalised page type.
LDP_PAGE_TYPES = ["ldp", "ldp-quickview"]
SRP_PAGE_TYPES = [
    "srp",
    "srp-list",
    "srp-map",
    "srp-photo",
    "srp-list-map",
    "srp-list-photo",
    "srp-listmap",
    "srp-fullmap",
    "srp-summary-card",
    "summary-card",
    "map",
    "ldp-map",
]

# Site sections by normalised channel: exact matches, then prefixes.
SITE_SECTION_EXACT = [
    (["homes"], "buy sell"),
    (["rentals"], "rentals"),
    (["agent-finder"], "far"),
    (["mortgage"], "mortgage"),
    (["news", "advice"], "news and insights"),
]
SITE_SECTION_PREFIX = [("marketing", "marketing"), ("advertising", "advertising")]
SITE_SECTION_LOCAL = "local"

# New property status tag values.
SALE_STATUSES = ["for_sale", "new_community", "foreclosure", "new_construction"]
# Legacy status tokens (after the page prefix, '-' read as '_').
LEGACY_FOR_SALE = ["for_sale", "new_community", "new_home_plan"]
LEGACY_NOT_FOR_SALE = ["not_for_sale", "recently_sold", "off_market"]
LEGACY_FOR_RENT = ["for_rent", "rental", "rentals"]
LEGACY_SUB = [
    (["recently_sold"], "recently sold"),
    (["off_market"], "off market"),
    (["foreclosure", "foreclosures"], "foreclosure"),
    (["new_plan"], "new plan"),
]

# Platform classification.
APP_CHANNELS = ["core-ios", "core-android", "rentals-ios", "rentals-android"]

# Tag-manager click types: ordered rules, the first match wins. Each rule is
# (click type id, tag substrings (any), page-variant substrings (any, or None),
# ad-type substrings (any, or None), channel substrings (any, or None)); all
# comparisons are on lower-cased text.
CLICK_TYPE_RULES = [
    (70, ["page_view"], None, None, None),
    (109, ["cobroke:nearby"], None, None, None),
    (180, ["agent:site", "agentsite"], None, None, None),
    (181, ["broker:site", "brokersite"], None, None, None),
    (183, ["office:logo"], None, None, None),
    (187, ["result:photo", "result:link"], ["srp-list"], ["basic", "cobroke"], None),
    (
        188,
        [
            "result:save",
            "top:save",
            "slideshow:save",
            "persistant-cta:save",
            "nearby-listing:save",
            "additional-listings:save",
            "other-communities:save",
            "nearby-listings:save",
        ],
        None,
        None,
        None,
    ),
    (190, ["send_to_friend"], None, None, None),
    (203, ["result:photo", "result:link"], ["srp-list"], ["showcase"], None),
    (204, ["photogallery:photos"], None, None, None),
    (205, ["get-directions"], None, None, None),
    (206, ["schools"], None, None, None),
    (207, ["agent:otherlistings"], None, None, None),
    (208, ["broker:otherlistings"], None, None, None),
    (209, ["agentlistings:listings"], None, None, None),
    (213, ["virtual_tour"], None, None, None),
    (223, ["photogallery:street"], None, None, None),
    (226, ["photogallery:map"], None, None, None),
    (213, ["open-slideshow"], None, None, None),
    (230, ["slideshow:original"], None, None, None),
    (231, ["photo:next"], None, None, None),
    (232, ["photo:prev"], None, None, None),
    (236, ["propertyhistory"], None, None, None),
    (237, ["result:photo", "result:link"], ["srp-map"], None, None),
    (265, ["agent:photo"], None, None, None),
    (266, ["broker:photo"], None, None, None),
    (267, ["prev_property"], None, None, None),
    (268, ["next_property"], None, None, None),
    (269, ["estimatepayment"], None, None, None),
    (270, ["view_rates"], None, None, None),
    (295, ["share:email"], None, None, None),
    (301, ["share_on_social_media"], None, None, None),
    (310, ["my-account:login"], None, None, None),
    (343, ["buyer:agent:site"], None, None, None),
    (344, ["buyer:broker:site"], None, None, None),
    (347, ["more-filters"], None, None, None),
    (360, ["search:save"], None, None, None),
    (363, ["map-view", "list-view"], None, None, None),
    (497, ["special_offer"], None, None, None),
    (498, ["green_offer"], None, None, None),
    (508, ["srp_click"], None, None, ["new_community"]),
    (515, ["view_availability"], None, None, None),
    (517, ["featured-rental"], None, None, None),
    (541, ["view_builders_website"], None, None, None),
    (553, ["listingprovider:agentprofile"], None, None, None),
    (554, ["request_renovation_report"], None, None, None),
    (572, ["mini_map_agent_profile_view"], None, None, None),
    (573, ["advantage:headshot:mini-profile"], None, None, None),
    (575, ["advantage:view-full"], None, None, None),
    (307, ["agentprofile"], None, None, None),
    (584, ["seller_lead_submit"], None, None, None),
    (612, ["photo:next"], None, None, None),
    (615, ["page_view"], ["rate_table"], None, None),
]

# Override rules of the regex-typed clicks, in order: (click type id, tag regex
# or None, tag substrings (any) or None, page-variant substring or None,
# channel substring or None).
CLICK_OVERRIDES = [
    (589, "print_dtl_sell_sp", None, None, None),
    (237, "result:photo|result:link", None, "srp-map", None),
    (363, None, ["map-view", "list-view"], None, None),
    (508, None, ["srp_click"], None, "new_community"),
    (615, None, ["page_view"], "rate_table", None),
]

# App beacon classification by normalised status code and page type.
APP_LDP_PAGES = ["ldp", "ldp-nhplan"]
APP_FOR_SALE_CODES = ["fah", "nhms", "fcls"]
APP_STATUS_SUB = [("rcsd", "recently sold"), ("fcls", "foreclosure"), ("nhms", "new plan")]
APP_PAGE_VIEW_TYPE = "70"
APP_IMPRESSION_TYPES = ["186", "202"]
# Packed impression lists of app beacons and their list names.
IMPRESSION_LISTS = [
    ("params__querystring__basicoo_lid", "basic"),
    ("params__querystring__advantage_lid", "advantage"),
    ("params__querystring__turbo_active_lid", "turbo"),
]
