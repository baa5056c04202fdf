import random
from collections import Counter

import pytest

from finishline.errors import FinishlineError
from finishline.llm.mixing import plan_mix
from tests.llm.corpora import make_dataframe, sort_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    source_sizes = {"B": 10, "a": 40, "é": 150, None: 200}
    rows = [
        (n, "word", source) for n, source in enumerate(Counter(source_sizes).elements())
    ]
    report_df = plan_mix(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1), [1.5], 2
    ).report()
    totals_df = report_df.groupBy("source", "source_size", "target").sum("taken")
    # 600-word budget: B and a are capped at 20 and 80, then null at 400, leaving 100 for é.
    expected = [
        (None, 200, 400, 400),
        ("B", 10, 20, 20),
        ("a", 40, 80, 80),
        ("é", 150, 100, 100),
    ]
    assert sort_rows(totals_df) == expected


def test_thresholds_match_sorted_sampling_and_samples_nest_across_budgets(
    spark, no_broadcasts
):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randrange(30), rng.choice("aaaabc")) for n in range(300)]
    docs_df = make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    mix = plan_mix(docs_df, {"a": 3, "b": 1}, [0.3, 1.1], max_epochs=3, bucket_bits=5)
    report_pdf = (
        mix.report().toPandas().merge(mix.sizes.select("doc_id", "draw").toPandas())
    )

    for _, group in report_pdf.sort_values("draw").groupby(["source", "budget"]):
        target_size = round(group.target.iloc[0])
        epochs, remainder = divmod(target_size, group["size"].sum())
        min_error = min(
            abs(total - remainder) for total in [0, *group["size"].cumsum()]
        )
        assert abs(group.taken.sum() - target_size) == min_error
        assert group.copies.is_monotonic_decreasing and set(group.copies) <= {
            epochs,
            epochs + 1,
        }
    copies = report_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.3] <= copies[1.1]).all()
    assert report_pdf[report_pdf.source == "c"].copies.sum() == 0
    sampled_counts = Counter(
        row.doc_id for row in mix.apply(docs_df.repartition(2), 1.1).collect()
    )
    assert sampled_counts == +Counter(copies[1.1].to_dict())


def test_counts_words_and_preserves_columns_for_edge_case_rows(odd):
    mix = plan_mix(odd, [1], [2.0], 2)
    assert sorted(row.size for row in mix.report().collect()) == [
        0,
        0,
        0,
        3,
        5,
        20,
        30,
        60,
        60,
        60,
        400_000,
    ]
    nonempty_sources_df = odd.where("source IS DISTINCT FROM ''")
    assert sort_rows(mix.apply(odd, 2.0)) == sort_rows(
        nonempty_sources_df.union(nonempty_sources_df)
    )
    with pytest.raises(FinishlineError, match="budget"):
        mix.apply(odd, 1.0)


def test_empty_input_produces_empty_mix(odd):
    mix = plan_mix(odd.limit(0), (5, 2, 1))
    assert (
        mix.report().isEmpty() and mix.apply(odd.limit(0), 1.0).columns == odd.columns
    )
