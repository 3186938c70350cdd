"""Assessment rules: period of record, season months, limits, minimum counts.

Every constant of the E. coli methodology lives here, so a new cycle or a
changed standard is a configuration change, not a code change.

`Rules()` follows the evident intent of the methodology.  `Rules.as_written()`
applies its literal reading, where mismatched labels and spellings change
verdicts silently; it exists so the two readings can be compared.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class LimitRule:
    """One row of the individual-sample limit table.

    A pairing matches when its SiteType is in `site_types` and its ORW flag is
    in `orw` (`None` matches any flag, null included).
    """

    site_types: tuple[str, ...]
    orw: tuple[str, ...] | None
    primary: float
    secondary: float


# Individual-sample limits in MPN or CFU per 100 mL, first match wins:
# free-flowing streams 410 / 2050, outstanding-resource streams and lakes 298 / 1490.
RIVER = "River/Stream"
LAKE_TYPES = ("Lake/Reservoir", "LAKES")
IS_LIMITS = (
    LimitRule((RIVER,), ("N",), 410.0, 2050.0),
    LimitRule((RIVER,), ("Y",), 298.0, 1490.0),
    LimitRule(LAKE_TYPES, None, 298.0, 1490.0),
)
# Small-watershed streams are judged on the secondary-contact limit all year.
SECONDARY_WS_LIMIT = 2050.0
# Geometric-mean limits: 126 in the primary season, 630 in the secondary.
GM_LIMIT_PRIMARY = 126.0
GM_LIMIT_SECONDARY = 630.0

PRIMARY = "PRIMARY"
SECONDARY = "SECONDARY"
SECONDARY_WS = "SECONDARY_WS"
FAIL = "FAIL"
ATTAIN = "ATTAIN"
NOT_ASSESSED = "NOT_ASSESSED"


@dataclasses.dataclass(frozen=True)
class Rules:
    """Frozen configuration of one assessment run."""

    por_start: dt.date = dt.date(2018, 4, 1)
    por_end: dt.date = dt.date(2023, 3, 31)
    parameter: str = "Escherichia coli"
    usable: str = "USE"
    # Primary (swimming) season, inclusive calendar months.
    primary_first_month: int = 5
    primary_last_month: int = 9
    river_type: str = RIVER
    small_watershed_sqmi: float = 10.0
    # Individual-sample method.
    is_min_samples: int = 8
    is_fail_rate: float = 0.25
    is_limits: tuple[LimitRule, ...] = IS_LIMITS
    is_secondary_ws_limit: float | None = SECONDARY_WS_LIMIT
    # Geometric-mean method.
    gm_lake_types: tuple[str, ...] = LAKE_TYPES
    gm_min_samples: int = 5
    gm_window_days: int = 30
    gm_dense_samples: int = 5
    gm_limit_primary: float = GM_LIMIT_PRIMARY
    gm_limit_secondary: float | None = GM_LIMIT_SECONDARY
    round_digits: int = 6
    # Switches between the intended and the literal reading.
    drop_null_results: bool = True
    leap_day_is_secondary: bool = True
    not_assessed_without_limit: bool = True
    gm_width_within_pairing: bool = True
    strict_gate: bool = False

    @classmethod
    def as_written(cls, **overrides) -> Rules:
        """The literal reading of the rules.

        Null results count, February 29 gets no season, small watersheds and
        the 'LAKES' spelling get no individual-sample limit, 'Lake/Reservoir'
        is not eligible for the geometric mean, secondary-season means get no
        verdict, and the rolling width counts samples of every pairing.
        """
        base = dict(
            drop_null_results=False,
            leap_day_is_secondary=False,
            not_assessed_without_limit=False,
            gm_width_within_pairing=False,
            is_limits=(
                LimitRule((RIVER,), ("N",), 410.0, 2050.0),
                LimitRule((RIVER,), ("Y",), 298.0, 1490.0),
                LimitRule(("Lake/Reservoir",), None, 298.0, 1490.0),
            ),
            is_secondary_ws_limit=None,
            gm_lake_types=("LAKES",),
            gm_limit_secondary=None,
        )
        base.update(overrides)
        return cls(**base)

    def with_period(self, start: dt.date, end: dt.date) -> Rules:
        return dataclasses.replace(self, por_start=start, por_end=end)
