"""An independent grader in exact fractions, used to check the Spark grading."""

from __future__ import annotations

import re
from fractions import Fraction


def _f(x):
    return None if x is None else Fraction(str(x))


def grade(measured, nominal, observed, ambient, twin, t_max, t_excess, sticker):
    m, n, obs, amb, tw, tmax, tex = map(_f, (measured, nominal, observed, ambient, twin, t_max, t_excess))
    lf = m / n if (m is not None and n is not None and m != 0 and n != 0) else None
    if lf is None:
        band = "OVERLOAD"
    elif lf < Fraction(3, 10):
        band = "LOW"
    elif lf < Fraction(6, 10):
        band = "MEDIUM"
    elif lf <= 1:
        band = "HIGH"
    else:
        band = "OVERLOAD"
    rise = obs - amb if obs is not None and amb is not None else None
    digits = re.search(r"[0-9]+", sticker) if sticker is not None else None
    s = Fraction(int(digits.group(0))) if digits else None
    if s is not None and tmax is not None and s >= tmax:
        s_rank, s_exc = 2, s - tmax
    else:
        s_rank, s_exc = 3, Fraction(0)
    t_rank, t_exc = 3, Fraction(0)
    if band == "LOW" and rise is not None and rise > 10:
        t_rank, t_exc = 1, rise - 10
    elif band == "MEDIUM" and tw is not None:
        x = (obs - tw) / lf**2 / 4 if obs is not None else None
        if x is not None and x >= 30:
            t_rank, t_exc = 2, x - 30
    elif band == "MEDIUM":
        x = rise / Fraction(36, 100) - tex if rise is not None and tex is not None else None
        if x is not None and x > 0:
            t_rank, t_exc = 1, x
    elif band in ("HIGH", "OVERLOAD"):
        base = rise / lf**2 if band == "HIGH" and rise is not None else rise
        x = base - tex if base is not None and tex is not None else None
        if x is not None and x > 30:
            t_rank, t_exc = 1, x
        elif x is not None and x >= 0:
            t_rank, t_exc = 2, x
    worst = min(s_rank, t_rank)
    name = {1: "CRITICAL", 2: "EMERGENCY"}.get(worst, "DEVELOPING")
    return band, name, max(s_exc, t_exc, Fraction(0))
