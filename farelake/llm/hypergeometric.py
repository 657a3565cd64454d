"""Column expressions for seeded sampling without replacement. They work on counts and never materialize the items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.expressions import let

# By Hoeffding's bound, a count from n draws deviates from its mean by over sqrt(20 n) with probability below 1e-17.
SQUARED_TAIL_BOUND_PER_DRAW = 20.0


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample the count per category among `draws` items drawn from a population with the given category `counts`."""

    def sample_category(state: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                state["pool"],
                count,
                state["draws"],
                F.xxhash64(seed, F.size(state["drawn"])),
            ),
            lambda n: make_state(
                state["pool"] - count,
                state["draws"] - n,
                F.array_append(state["drawn"], n),
            ),
        )

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("draws"),
            drawn.alias("drawn"),
        )

    population = F.aggregate(
        counts, F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = make_state(
        population, draws.cast("long"), F.array().cast("array<long>")
    )
    return F.aggregate(
        counts, initial_state, sample_category, lambda state: state["drawn"]
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in a `population` are among `draws` items drawn without replacement.

    Uses the Gumbel-max trick: add Gumbel noise to the log probability of each possible count and take the argmax. Each
    probability is derived from its ratio to the previous one, which avoids factorials.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    max_deviation = F.sqrt(SQUARED_TAIL_BOUND_PER_DRAW * F.least(draws, successes))
    min_count = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    max_count = F.least(draws, successes, F.ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, count: Column) -> Column:
        return F.struct(score.alias("score"), count.alias("count"))

    def update_state(state: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / float(
            1 << 52
        )
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        candidate = make_candidate(state["log_weight"] - F.ln(-F.ln(uniform)), count)
        return make_state(
            state["log_weight"] + F.ln(ratio), F.greatest(state["best"], candidate)
        )

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), min_count)
    )
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_state,
        lambda state: state["best"]["count"],
    )
