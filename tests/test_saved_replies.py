"""Model replies are kept and reused; the model and the titles are made up for the tests."""

import json
import uuid
from pathlib import Path

from pasarlens.plans.enrich import enrich_specs


def counting_model(folder, failing=()):
    """A model that leaves one file for every call and fails for some titles."""
    def model(titles):
        (Path(folder) / uuid.uuid4().hex).write_text("\n".join(titles))
        if set(titles) & set(failing):
            raise TimeoutError
        return json.dumps([{"flavor": f"of {t}", "weight": None, "variant": None} for t in titles]), None
    return model


def listings(spark, titles):
    return spark.createDataFrame([(t, None, "5g", "box") for t in titles],
                                 "product_name string, flavor string, weight string, variant string")


def test_known_titles_are_never_sent_again(spark, tmp_path):
    calls = lambda: sorted(p.read_text() for p in (tmp_path / "calls").iterdir())
    (tmp_path / "calls").mkdir()
    root, first = f"{tmp_path}/store", [f"t{i}" for i in range(25)]

    def run(titles, **options):
        filled, _ = enrich_specs(spark, listings(spark, titles), counting_model(tmp_path / "calls", **options), root, batch_size=1)
        return {r.product_name: r.flavor for r in filled.collect()}

    assert run(first, failing=["t3"]) == {t: None if t == "t3" else f"of_{t}" for t in first}
    assert calls() == sorted(first + ["t3"] * 2)
    # Only the failed title and a new one are sent; all others come from the store.
    assert run(first + ["new"]) == {t: f"of_{t}" for t in first + ["new"]}
    assert calls() == sorted(first + ["t3"] * 3 + ["new"])
    assert run(first + ["new"]) == {t: f"of_{t}" for t in first + ["new"]}
    assert calls() == sorted(first + ["t3"] * 3 + ["new"])
