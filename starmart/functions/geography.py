"""Mapping of countries to sales regions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    transform_keys,
    try_element_at,
)

from starmart.functions.text import normalise

Regions = Mapping[str, Sequence[str]]

# Reporting regions, with country names exactly as they appear in the order system.
REGIONS: Regions = {
    "Europa Occidental": (
        "Austria",
        "Belgium",
        "Cyprus",
        "Denmark",
        "Finland",
        "France",
        "Germany",
        "Iceland",
        "Italy",
        "Malta",
        "Netherlands",
        "Norway",
        "Portugal",
        "Spain",
        "Sweden",
        "Switzerland",
        "United Kingdom",
    ),
    "Europa del Este": ("Czech Republic", "EIRE", "Lithuania", "Poland"),
    "América del Norte": ("Canada", "USA"),
    "América del Sur": ("Brazil",),
    "Asia-Pacífico": ("Australia", "Hong Kong", "Japan", "Singapore"),
    "Medio Oriente": (
        "Bahrain",
        "Israel",
        "Lebanon",
        "Saudi Arabia",
        "United Arab Emirates",
    ),
}
OTHER_REGION = "Otra Región"


def _build_region_map(regions: Regions) -> Column:
    """Build a country-to-region map column, which the optimizer folds into a constant."""
    region_by_country = {
        country: region
        for region, countries in regions.items()
        for country in countries
    }
    return from_json(lit(json.dumps(region_by_country)), "map<string, string>")


def lookup_region(country: Column, regions: Regions = REGIONS) -> Column:
    """Look up a country's region by exact match. Return ``OTHER_REGION`` for unmatched or null countries."""
    return coalesce(
        try_element_at(_build_region_map(regions), country), lit(OTHER_REGION)
    )


def lookup_region_normalised(country: Column, regions: Regions = REGIONS) -> Column:
    """Look up a country's region after normalising whitespace and case. Return null if there is no match."""
    normalised = transform_keys(
        _build_region_map(regions), lambda name, _: normalise(name)
    )
    return try_element_at(normalised, normalise(country))
