import numpy as np
import pytest

from tests.llm.corpora import documents, prose, collect_results
from tests.support import rows_of, table
from txnscore.llm.domains import fit_domains
from txnscore.llm.mixing import explode_copies, fit_rates, mix_to_targets

# Synthetic domains with small, disjoint vocabularies. Every fourth document is "law".
DOMAINS = ["law" if doc_id % 4 == 0 else "news" for doc_id in range(400)]
TEXTS = [
    prose(n, 20 + n % 30, "ab" if name == "law" else "yz")
    for n, name in enumerate(DOMAINS)
]
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *enumerate(DOMAINS[:200]),
        (1, "news"),
        (2, None),
        (None, "law"),
        (999, "absent"),
    ]
    return fit_domains(documents(spark, TEXTS), table(spark, LABEL_SCHEMA, *labels))


def fitted_rates(spark, n_tokens, posteriors, targets, max_rate):
    rows = (
        (n, int(t), p.tolist(), 1.0)
        for n, (t, p) in enumerate(zip(n_tokens, posteriors))
    )
    df = table(
        spark, "id long, n_tokens long, posteriors array<double>, rate double", *rows
    )
    return np.array(rows_of(fit_rates(df, targets, max_rate), "id", "rate"))[:, 1]


def test_sample_matches_target_weights_and_held_out_domains_are_correct(spark, model):
    weights = {"law": 3, "news": 1, "never seen": 9}
    mixed = mix_to_targets(documents(spark, [*TEXTS, "", None]), model, weights)
    *rows, empty, null = collect_results(mixed)
    assert {(row["n_tokens"], row["rate"], row["copies"]) for row in (empty, null)} == {
        (0, 0, 0)
    }
    is_law = np.array(DOMAINS) == "law"
    law_posteriors = np.array([dict(row["posteriors"])["law"] for row in rows])
    assert ((law_posteriors > 0.5) == is_law)[200:].all()

    n_tokens, rates, copies = np.array(
        [(r["n_tokens"], r["rate"], r["copies"]) for r in rows]
    ).T
    assert [rates * n_tokens @ law_posteriors, rates @ n_tokens] == pytest.approx(
        [0.75 * n_tokens.sum(), n_tokens.sum()], rel=1e-3
    )
    assert (copies * n_tokens) @ is_law / (copies @ n_tokens) == pytest.approx(
        0.75, abs=0.05
    )
    assert explode_copies(mixed).count() == copies.sum()


@pytest.mark.parametrize(
    "targets, max_rate", [((0.5, 0.3, 0.2), np.inf), ((0.9, 0.1, 0.0), 1.5)]
)
def test_fit_error_with_soft_memberships_matches_reference_solver(
    spark, targets, max_rate
):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.3] * 3, 200)
    token_shares = (posteriors * n_tokens[:, None]).T / n_tokens.sum()

    def compute_error(rates):
        return np.sqrt(
            ((token_shares @ rates - targets) ** 2 / token_shares.sum(axis=1)).sum()
        )

    reference_rates = np.ones(200)
    for _ in range(20_000):
        residuals = (token_shares @ reference_rates - targets) / token_shares.sum(
            axis=1
        )
        reference_rates = np.clip(reference_rates - posteriors @ residuals, 0, max_rate)
    rates = fitted_rates(spark, n_tokens, posteriors, targets, max_rate)
    assert 0 <= rates.min() and rates.max() <= max_rate
    assert compute_error(rates) == pytest.approx(
        compute_error(reference_rates), abs=2e-3
    )


def test_sampling_rate_is_uniform_without_labels(spark):
    docs = documents(spark, ["word " * 200_000, "word"])
    rows = collect_results(
        mix_to_targets(
            docs, fit_domains(docs, table(spark, LABEL_SCHEMA)), {"law": 1}, 2
        )
    )
    assert [(row["n_tokens"], row["copies"]) for row in rows] == [(200_000, 2), (1, 2)]


def test_empty_input_produces_empty_mix(spark, model):
    assert mix_to_targets(documents(spark, []), model, {"law": 1}).isEmpty()
