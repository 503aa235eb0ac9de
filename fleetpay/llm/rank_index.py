"""A learned index from ranks to offsets.

An ascending list of offsets is covered by straight segments that each miss no
offset by more than a fixed error.  What is stored is one line for each segment
and one byte for each offset: the difference from its line.  A lookup predicts
the offset from the line and corrects it with that byte, so it is exact.
"""

from __future__ import annotations

import numpy as np

ERROR = 100  # with rounding, every difference fits a signed byte


class RankIndex:
    def __init__(self, offsets: np.ndarray):
        starts, slopes = [], []
        at = 0
        while at < offsets.size:
            end, slope = _longest_segment(offsets, at)
            starts.append(at)
            slopes.append(slope)
            at = end
        self.starts = np.array(starts, np.int64)
        self.slopes = np.array(slopes)
        self.bases = offsets[self.starts]
        lengths = np.diff(np.append(self.starts, offsets.size))
        ranks = np.arange(offsets.size)
        self.residuals = (offsets - self._predict(ranks, np.repeat(np.arange(lengths.size), lengths))).astype(np.int8)

    def _predict(self, ranks: np.ndarray, segment: np.ndarray) -> np.ndarray:
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offset of each rank."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self._predict(ranks, segment) + self.residuals[ranks]


def _longest_segment(offsets: np.ndarray, at: int) -> tuple[int, float]:
    """End and slope of the longest segment from ``at`` on.  Each further offset
    narrows the range of slopes that pass it closely enough; the segment ends
    where the range is empty.  The steps double, so the work is in proportion
    to the length of the segment."""
    low, high, end, step = -np.inf, np.inf, at + 1, 512
    while end < offsets.size:
        stop = min(end + step, offsets.size)
        run, rise = np.arange(end - at, stop - at), offsets[end:stop] - offsets[at]
        lows = np.maximum(np.maximum.accumulate((rise - ERROR) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + ERROR) / run), high)
        empty = lows > highs
        fits = int(empty.argmax()) if empty.any() else run.size
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        end += fits
        if fits < run.size:
            break
        step *= 2
    return end, (low + high) / 2 if np.isfinite(low) else 0.0
