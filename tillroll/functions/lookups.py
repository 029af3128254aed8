"""Fixed business lookups: exchange rates, the sales-region map and value corrections.

Each lookup is plain data in its natural order. Jobs turn them into Column expressions or into
small DataFrames whose size is fixed by the literal here, so they are safe to broadcast.
"""

from __future__ import annotations

# Rupees per unit of each billing currency, as used for the INR conversion of order lines.
INR_RATES: dict[str, str] = {
    "INR": "1.00",
    "AED": "24.18",
    "AUD": "57.55",
    "CAD": "62.93",
    "GBP": "117.98",
    "SGD": "68.18",
    "USD": "88.29",
}

# Country names by the feed's country code.
COUNTRY_NAMES: dict[str, str] = {
    "AE": "United Arab Emirates",
    "AU": "Australia",
    "CA": "Canada",
    "GB": "United Kingdom",
    "IN": "India",
    "SG": "Singapore",
    "US": "United States",
}

# Sales regions: country name -> region -> state codes (35 country/state pairs in all).
REGION_MAP: dict[str, dict[str, list[str]]] = {
    "India": {
        "West": ["MH", "GJ", "RJ"],
        "South": ["KA", "TN", "TS", "AP", "KL"],
        "North": ["UP", "WB", "DL"],
    },
    "Australia": {
        "SouthEast": ["VIC"],
        "West": ["WA"],
        "East": ["NSW"],
        "NorthEast": ["QLD"],
    },
    "United Kingdom": {
        "England": ["ENG"],
        "Wales": ["WLS"],
        "Northern Ireland": ["NIR"],
        "Scotland": ["SCT"],
    },
    "United States": {
        "NorthEast": ["MA", "NJ", "NY"],
        "South": ["FL", "TX"],
        "West": ["CA"],
    },
    "United Arab Emirates": {
        "Abu Dhabi": ["AUH"],
        "Dubai": ["DU"],
        "Sharjah": ["SHJ"],
    },
    "Singapore": {
        "Singapore": ["SG"],
    },
    "Canada": {
        "West": ["BC", "AB"],
        "East": ["ON", "QC", "NS"],
        "Other": ["IL"],
    },
}

# Region for customers whose country/state pair is not in REGION_MAP.
DEFAULT_REGION = "Other"

# Whole-value, case-sensitive corrections of brand category aliases.
CATEGORY_ALIASES: dict[str, str] = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}

# Whole-value, case-sensitive corrections of misspelt product materials.
MATERIAL_FIXES: dict[str, str] = {"Coton": "Cotton", "Ruber": "Rubber"}

# Sales channel codes and their display names; other values pass through unchanged.
CHANNEL_NAMES: dict[str, str] = {"web": "Website", "app": "Mobile"}

# The one quantity word the order feed spells out.
QUANTITY_WORDS: dict[str, str] = {"Two": "2"}

# Day names that make a calendar day a weekend day.
WEEKEND_DAYS: list[str] = ["Saturday", "Sunday"]

# Filler for missing text attributes in silver and gold.
NOT_AVAILABLE = "Not Available"


def region_pairs() -> list[tuple[str, str, str]]:
    """Flatten REGION_MAP into (country, state, region) rows."""
    return [
        (country, state, region)
        for country, regions in REGION_MAP.items()
        for region, states in regions.items()
        for state in states
    ]
