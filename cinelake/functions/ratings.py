"""Vote-weighted ratings using a Bayesian average."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, try_divide

# The prior: every movie starts as if it had this many votes at this rating.
PRIOR_VOTES = 250
PRIOR_RATING = 7.0


def weighted_rating(
    rating: Column,
    votes: Column,
    prior_votes: float = PRIOR_VOTES,
    prior_rating: float = PRIOR_RATING,
) -> Column:
    """Compute the Bayesian average, which shrinks ratings with few votes towards the prior.

    Returns null if `rating` or `votes` is null, or if `votes + prior_votes` is zero.
    """
    total_votes = votes.cast("double") + prior_votes
    rating_weight = try_divide(votes, total_votes)
    prior_weight = try_divide(lit(prior_votes), total_votes)
    return rating_weight * rating + prior_weight * prior_rating


def score_sort_key(score: Column) -> Column:
    """Return a sort key with 9-decimal precision, so floating-point error does not break ties."""
    return rint(score * 1e9)
