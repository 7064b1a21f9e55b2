"""Published models can be read, complete and once only, by a session that did not publish them."""

from conftest import sf_dir
from headway.plans import models, runs


def test_published_models_replace_earlier_ones(spark):
    folder = sf_dir("sf0.001")
    first = {r.model_name: r.row_count for r in runs.run_publish_shared_models(spark, folder).collect()}
    again = {r.model_name: r.row_count for r in runs.run_publish_shared_models(spark, folder).collect()}
    assert len(first) == 7 and first == again
    for name in first:
        wanted = getattr(runs, f"run_{name}")(spark, folder)
        found = models.read_shared_model(spark.newSession(), name)
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in wanted.schema], name
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect())), name
