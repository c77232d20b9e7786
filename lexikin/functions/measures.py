"""Similarity measures between two sparse vectors, as formulas over sums of per-feature terms.

A *term* maps the SQL expressions for one or two feature values to the SQL for their contribution.
A *measure* requests the sums it needs from a ``PairSums`` and returns the SQL for its result. The
aggregation itself is implemented in ``operators.similarity``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from lexikin.functions import ieee

Term = Callable[[str], str]
PairTerm = Callable[[str, str], str]


class PairSums(ABC):
    """Sums over the two vectors of a pair. Each method returns SQL; an empty sum is 0."""

    @abstractmethod
    def whole(self, side: int, term: Term) -> str:
        """Sum ``term`` over all features of side 1 or 2."""

    @abstractmethod
    def shared(self, term: PairTerm) -> str:
        """Sum ``term`` over the features present on both sides."""

    @abstractmethod
    def by_presence(
        self,
        both: PairTerm,
        only_first: Term | None = None,
        only_second: Term | None = None,
    ) -> str:
        """Sum ``both`` over shared features and each one-sided term over its side's unmatched ones.

        A value that makes its one-sided term NaN or infinite must do the same to the shared term.
        """

    def union(self, term: PairTerm) -> str:
        """Sum ``term`` over the features present on either side, treating missing values as 0."""
        return self.by_presence(term, lambda a: term(a, "0D"), lambda b: term("0D", b))

    def symmetric(self, term: PairTerm) -> str:
        """Compute ``union`` for a symmetric term, so both sides can reuse one one-sided sum."""
        return self.by_presence(term, lambda a: term(a, "0D"), lambda b: term(b, "0D"))


Measure = Callable[[PairSums], str]


def _identity(x: str) -> str:
    return x


def _square(x: str) -> str:
    return f"({x}) * ({x})"


def _total_mass(sums: PairSums) -> str:
    return f"{sums.whole(1, _identity)} + {sums.whole(2, _identity)}"


def _kl_term(own: str, other: str) -> str:
    return f"{own} * {ieee.ln(ieee.divide(own, f'({own} + {other}) / 2'))}"


def _unmatched_kl_term(own: str) -> str:
    """Return ``_kl_term`` for a feature missing from the other side, avoiding a per-row log."""
    return f"if({own} != 0 AND {ieee.is_finite(own)}, {own} * ln(2), {ieee.NAN})"


def manhattan(sums: PairSums) -> str:
    """Return the Manhattan distance: the sum of absolute differences."""
    return sums.symmetric(lambda a, b: f"abs({a} - {b})")


def euclidean(sums: PairSums) -> str:
    """Return the Euclidean distance: the square root of the sum of squared differences."""
    return f"sqrt({ieee.maximum(sums.symmetric(lambda a, b: _square(f'{a} - {b}')), '0D')})"


def cosine(sums: PairSums) -> str:
    """Return the cosine similarity, or NaN if either norm is 0 or not finite."""
    norm_product = f"sqrt({sums.whole(1, _square)}) * sqrt({sums.whole(2, _square)})"
    return ieee.divide(
        sums.shared(lambda a, b: f"{a} * {b}"), ieee.finite_or(norm_product, ieee.NAN)
    )


def jaccard(sums: PairSums) -> str:
    """Return the weighted Jaccard index: the sum of minima divided by the sum of maxima."""
    return ieee.divide(sums.symmetric(ieee.minimum), sums.symmetric(ieee.maximum))


def dice(sums: PairSums) -> str:
    """Return the weighted Dice coefficient: twice the sum of minima divided by the total mass."""
    return ieee.divide(f"2 * {sums.symmetric(ieee.minimum)}", _total_mass(sums))


def left_kl_divergence(sums: PairSums) -> str:
    """Return the unnormalised Kullback-Leibler divergence of side 1 from the mean of both sides."""
    return sums.by_presence(_kl_term, only_first=_unmatched_kl_term)


def right_kl_divergence(sums: PairSums) -> str:
    """Return the unnormalised Kullback-Leibler divergence of side 2 from the mean of both sides."""
    return sums.by_presence(lambda a, b: _kl_term(b, a), only_second=_unmatched_kl_term)


def jensen_shannon(sums: PairSums) -> str:
    """Return the Jensen-Shannon divergence as the sum of both KL divergences, not halved."""
    return f"{left_kl_divergence(sums)} + {right_kl_divergence(sums)}"


def overlap(sums: PairSums) -> str:
    """Return the overlap coefficient: the sum of minima divided by the smaller side's mass."""
    min_mass = ieee.minimum(sums.whole(1, _identity), sums.whole(2, _identity))
    return ieee.divide(sums.symmetric(ieee.minimum), min_mass)


def shared_mass(sums: PairSums) -> str:
    """Return the fraction of both sides' total mass that is on shared features."""
    return ieee.divide(sums.shared(lambda a, b: f"{a} + {b}"), _total_mass(sums))


def inclusion(sums: PairSums) -> str:
    """Return the fraction of side 1's mass that is on shared features. This is asymmetric."""
    return ieee.divide(sums.shared(lambda a, b: a), sums.whole(1, _identity))


SIMILARITIES: dict[str, Measure] = {
    "manhattan": manhattan,
    "euclidean": euclidean,
    "cosine": cosine,
    "jaccard": jaccard,
    "dice": dice,
    "js": jensen_shannon,
}
DIVERGENCES: dict[str, Measure] = {
    "kl1": left_kl_divergence,
    "kl2": right_kl_divergence,
}
EXTRA_SIMILARITIES: dict[str, Measure] = {
    "overlap": overlap,
    "shared_mass": shared_mass,
    "inclusion": inclusion,
}
