"""Lag features, with each feature group defined as a mapping from column name to SQL expression.

Lag K of a measure is its value K seasons before the row's season, in a column such as ``qty_lag2``.
It is 0 for an inactive season and null for a season before ``first_season``.
"""

from collections.abc import Iterable, Sequence

from resow.config import Settings


def lag_numbers(settings: Settings) -> range:
    """Return the lag offsets, from 1 (the previous season) to the oldest lag."""
    return range(1, settings.lags + 1)


def lag_value_exprs(measures: Sequence[str], settings: Settings) -> dict[str, str]:
    """Build SQL that extracts lag values from the nullable ``lagK`` structs of season measures."""
    lags = lag_numbers(settings)
    features = {f"active_lag{k}": f"IF(lag{k}.lines > 0, 1, 0)" for k in lags}
    for measure in measures:
        for k in lags:
            in_range = f"season >= {settings.first_season + k}"
            features[f"{measure}_lag{k}"] = (
                f"IF({in_range}, coalesce(lag{k}.{measure}, 0), NULL)"
            )
    return features


def trend_exprs(settings: Settings) -> dict[str, str]:
    """Build SQL for season differences (older minus newer), peak shares and lag1/lag2 ratios."""
    lags = lag_numbers(settings)
    features = {}
    for measure in ("lines", "qty"):
        features[f"{measure}_diff_lag1"] = f"{measure}_lag1"
        for k in lags[1:]:
            features[f"{measure}_diff_lag{k}"] = (
                f"{measure}_lag{k} - {measure}_lag{k - 1}"
            )
    for k in lags:
        features[f"peak_share_lag{k}"] = (
            f"try_divide(qty_lag{k}, {_peak_sql('qty', lags)})"
        )
    for measure in ("qty", "lines"):
        ratio = f"coalesce(try_divide({measure}_lag1, {measure}_lag2), 1)"
        features[f"{measure}_ratio"] = f"IF({measure}_lag1 = 0, 0, {ratio})"
    return features


def summary(
    distinct_count_measures: Sequence[str], settings: Settings
) -> dict[str, str]:
    """Build SQL for totals, means and maxima over the lags.

    Each of ``distinct_count_measures`` gets a maximum and a mean. Seasons before ``first_season``
    count as inactive but are excluded from the means.
    """
    lags = lag_numbers(settings)

    def total_sql(measure: str) -> str:
        return sum_sql(f"coalesce({measure}_lag{k}, 0)" for k in lags)

    def mean_sql(measure: str) -> str:
        return f"try_divide({total_sql(measure)}, least(season - {settings.first_season}, {len(lags)}))"

    features = {
        "active_seasons": total_sql("active"),
        "inactive_seasons": f"{len(lags)} - {total_sql('active')}",
        "total_lines": total_sql("lines"),
        "avg_lines": mean_sql("lines"),
        "total_qty": total_sql("qty"),
        "avg_qty": mean_sql("qty"),
        "max_qty": _peak_sql("qty", lags),
        "max_minus_avg": f"{_peak_sql('qty', lags)} - {mean_sql('qty')}",
    }
    for measure in distinct_count_measures:
        features[f"max_{measure}"] = _peak_sql(measure, lags)
        features[f"avg_{measure}"] = mean_sql(measure)
    return features


def streak_exprs(presence_lag: int, settings: Settings) -> dict[str, str]:
    """Build SQL for active-season streaks and counts of transitions between active and inactive.

    The presence streak ends at ``presence_lag`` and excludes the oldest lag.
    """
    lags = lag_numbers(settings)
    active_flags = [f"active_lag{k}" for k in lags]
    return {
        "longest_streak": longest_streak_sql(active_flags),
        "current_streak": _leading_streak_sql(active_flags),
        "presence_streak": _leading_streak_sql(active_flags[presence_lag - 1 : -1]),
        "arrival_count": sum_sql(
            f"int(active_lag{k} > active_lag{k + 1})" for k in lags[1:-1]
        ),
        "lapse_count": sum_sql(
            f"int(active_lag{k} < active_lag{k + 1})" for k in lags[:-1]
        ),
    }


def longest_streak_sql(flags: Sequence[str]) -> str:
    """Build SQL for the length of the longest run of consecutive flag columns equal to 1."""
    return f"greatest(0, {', '.join(_leading_streak_sql(flags[start:]) for start in range(len(flags)))})"


def sum_sql(terms: Iterable[str]) -> str:
    """Build SQL for the sum of the terms, or 0 if there are none."""
    return f"({' + '.join(terms) or 0})"


def _peak_sql(measure: str, lags: range) -> str:
    return f"greatest({', '.join(f'{measure}_lag{k}' for k in lags)})"


def _leading_streak_sql(flags: Sequence[str]) -> str:
    """Build SQL that counts the leading flag columns equal to 1, stopping at the first 0."""
    when_clauses = " ".join(
        f"WHEN {flag} = 0 THEN {length}" for length, flag in enumerate(flags)
    )
    return f"CASE {when_clauses} ELSE {len(flags)} END" if flags else "0"
