"""Settings that control which data is loaded into the warehouse."""

from dataclasses import dataclass, replace
from datetime import date

# Labels as they appear in the source data.
CRUDE = "Crude prevalence"
AGE_ADJUSTED = "Age-adjusted prevalence"
FULL_COUNT = "Sheltered and Unsheltered Count"
SHELTERED_ONLY = "Sheltered-Only Count"
NATIONAL_ABBR = "US"
HPI_SERIES = "FHFA_HPI_COUNTY_BULK"
NATIONAL_SERIES = (
    ("MORTGAGE30US", "mortgage_rate_30yr"),
    ("CUSR0000SEHA", "average_rent"),
)
HEALTH_MEASURES = {"MHLTH": "poor_mental_health_pct", "SLEEP": "poor_sleep_pct"}

NATIONAL_MEASURES = tuple(measure for _, measure in NATIONAL_SERIES)


@dataclass(frozen=True)
class Settings:
    """Scope of staging and loading.

    Attributes:
        value_type: The type of health estimate to keep.
        start_date: The earliest observation date to include from the economic series.
        national_series: Pairs of series id and the measure that the series supplies.
        sheet_year: The year of the homelessness sheet to load.
        housing_years: The years that the housing fact covers.
    """

    value_type: str = CRUDE
    start_date: date = date(2015, 1, 1)
    national_series: tuple[tuple[str, str], ...] = NATIONAL_SERIES
    sheet_year: int = 2023
    housing_years: tuple[int, ...] = (2022, 2023)

    def narrowed_to(self, year: int) -> "Settings":
        """Return settings with the same housing rows for ``year``, skipping other years' prices and earlier dates."""
        years = tuple(
            housing_year for housing_year in self.housing_years if housing_year == year
        )
        start_date = max(
            [self.start_date, *(date(housing_year, 1, 1) for housing_year in years)]
        )
        return replace(self, housing_years=years, start_date=start_date)


DEFAULT_SETTINGS = Settings()
