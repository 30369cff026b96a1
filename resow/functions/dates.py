"""Parse and format export dates, and map dates to seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from resow.config import Settings

DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"
MAX_YEAR = 1_000_000


def parse_date(text: Column) -> Column:
    """Parse a ``day.month.year`` string, returning null for other formats or invalid dates."""
    day = F.substring_index(text, ".", 1)
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    year = F.substring_index(text, ".", -1)
    return F.when(
        text.rlike(DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def format_date(date_col: str) -> Column:
    """Format a date column as a string that ``parse_date`` accepts."""
    return F.date_format(date_col, "dd.MM.yyyy")


def season_of(date_col: str, settings: Settings) -> Column:
    """Return the season containing the date in ``date_col``."""
    rollover_condition = f"month({date_col}) >= {settings.season_start_month}"
    return F.expr(
        f"year({date_col}) + IF({rollover_condition}, {_season_year_offset(settings)}, 0)"
    )


def days_into_season(date_col: str, season_col: str, settings: Settings) -> Column:
    """Return the number of days from the season start to the date; negative for earlier dates."""
    season_start = f"make_date({season_col} - {_season_year_offset(settings)}, {settings.season_start_month}, 1)"
    # A recorded season can be any number, so guard against years outside the supported date range.
    return F.expr(
        f"IF(abs(bigint({season_col})) <= {MAX_YEAR}, datediff({date_col}, {season_start}), NULL)"
    )


def _season_year_offset(settings: Settings) -> int:
    """Return the offset from a season's start year to the year it is named after."""
    return 0 if settings.season_start_month == 1 else 1
