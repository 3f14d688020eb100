"""Analysis parameters and the scale and q grids they define.

Grids are tiny (tens to hundreds of points), so they are computed once on the
Spark driver with exact decimal arithmetic and handed to the plan as literal
arrays, where Catalyst folds them into the generated code.

Grid rule: ``step = (end - start) / (count - 1)`` in decimal arithmetic on the
shortest decimal forms of the two doubles, rounded half-up to 16 decimal
places; point ``i`` is ``start + i * step`` in decimal, converted to double
last.  Decimal stepping is what makes the default q grid hit 0 and 2 exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from decimal import ROUND_HALF_UP, Decimal, localcontext

# Defaults of the analysis: q grid, scale grid, detrending penalty and fit.
DEFAULT_Q_MIN = -5.0
DEFAULT_Q_MAX = 5.0
DEFAULT_Q_COUNT = 101
DEFAULT_SCALE_MIN = 16
DEFAULT_SCALE_MAX = 1024
DEFAULT_SCALE_COUNT = 19
DEFAULT_REG_PARAM = 0.3
DEFAULT_L1_RATIO = 0.8
DEFAULT_LOG_BASE = 2.0
DEFAULT_INTERCEPT = True

# q values this close to zero are treated as exactly zero (the geometric-mean branch).
Q_ZERO_TOLERANCE = 1e-12
# Decimal places of the grid step.
GRID_STEP_DECIMALS = 16
# With reg_param = 0, a segment whose residual variance v - c*c is at most this
# fraction of v is a straight profile stretch and counts as rms 0.
LEAST_SQUARES_ZERO_RESIDUAL = 1e-13


def _linspace(start: float, end: float, count: int) -> tuple[float, list[float]]:
    """Decimal linear space; returns (step, points) as doubles."""
    with localcontext() as ctx:
        ctx.prec = 60
        lo = Decimal(repr(float(start)))
        hi = Decimal(repr(float(end)))
        step = ((hi - lo) / Decimal(count - 1)).quantize(
            Decimal(1).scaleb(-GRID_STEP_DECIMALS), rounding=ROUND_HALF_UP
        )
        points = [float(lo + step * i) for i in range(count)]
    return float(step), points


def q_grid(q_min: float, q_max: float, q_count: int) -> tuple[float, list[float]]:
    """The q grid as (step, values); values within 1e-12 of zero snap to 0."""
    step, qs = _linspace(q_min, q_max, q_count)
    return step, [0.0 if abs(q) <= Q_ZERO_TOLERANCE else q for q in qs]


def scale_grid(scale_min: int, scale_max: int, scale_count: int) -> list[int]:
    """Log-spaced integer scales: floor(2**e + 0.5) over a decimal grid of log2 exponents.

    Rounding may repeat a scale, e.g. (4, 16, 19) starts 4 4 5 5 5; repeats are kept.
    """
    _, exps = _linspace(math.log2(scale_min), math.log2(scale_max), scale_count)
    return [int(math.floor(2.0**e + 0.5)) for e in exps]


def validation_reason(
    q_min: float,
    q_max: float,
    q_count: int,
    scale_min: int,
    scale_max: int,
    scale_count: int,
    reg_param: float,
    l1_ratio: float,
    log_base: float,
) -> str | None:
    """First failing parameter check, or None when the parameters are usable."""
    if not q_count >= 2:
        return "q_count"
    if not scale_count >= 2:
        return "scale_count"
    if not q_min < q_max:
        return "q_range"
    if not 2 <= scale_min < scale_max:
        return "scale_range"
    if not (reg_param >= 0 and 0 <= l1_ratio <= 1):
        return "penalty"
    if not (log_base > 0 and log_base != 1):
        return "log_base"
    return None


@dataclass(frozen=True)
class AnalysisParams:
    """Immutable parameters of one analysis.

    ``reg_param`` and ``l1_ratio`` set the elastic-net penalty of the per-segment
    trend line (``l1 = reg_param * l1_ratio``, ``l2 = reg_param * (1 - l1_ratio)``);
    ``reg_param = 0`` is ordinary least squares, the setting recommended for
    scientific use because the penalised fit depends on the data's units.
    """

    q_min: float = DEFAULT_Q_MIN
    q_max: float = DEFAULT_Q_MAX
    q_count: int = DEFAULT_Q_COUNT
    scale_min: int = DEFAULT_SCALE_MIN
    scale_max: int = DEFAULT_SCALE_MAX
    scale_count: int = DEFAULT_SCALE_COUNT
    reg_param: float = DEFAULT_REG_PARAM
    l1_ratio: float = DEFAULT_L1_RATIO
    log_base: float = DEFAULT_LOG_BASE
    intercept: bool = DEFAULT_INTERCEPT

    def __post_init__(self) -> None:
        reason = validation_reason(
            self.q_min,
            self.q_max,
            self.q_count,
            self.scale_min,
            self.scale_max,
            self.scale_count,
            self.reg_param,
            self.l1_ratio,
            self.log_base,
        )
        if reason is not None:
            raise ValueError(f"invalid analysis parameters: {reason} check failed for {self!r}")

    def with_(self, **changes) -> AnalysisParams:
        return replace(self, **changes)

    @property
    def scales(self) -> list[int]:
        return scale_grid(self.scale_min, self.scale_max, self.scale_count)

    @property
    def q_step(self) -> float:
        return q_grid(self.q_min, self.q_max, self.q_count)[0]

    @property
    def qs(self) -> list[float]:
        return q_grid(self.q_min, self.q_max, self.q_count)[1]

    @property
    def l1(self) -> float:
        return self.reg_param * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.reg_param * (1.0 - self.l1_ratio)


DEFAULT_PARAMS = AnalysisParams()
# Short scale grid 16 23 32 45 64 91 128, for series of a few thousand readings.
SHORT_SCALES = dict(scale_min=16, scale_max=128, scale_count=7)
# Small scale grid 4 6 8 11 16 23 32, for many short series.
SMALL_SCALES = dict(scale_min=4, scale_max=32, scale_count=7)
# Wide q grid (-10, 10, 101), step 0.2.
WIDE_Q = dict(q_min=-10.0, q_max=10.0, q_count=101)
