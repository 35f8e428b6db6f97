"""From raw documents to training shards.

Each stage takes the session, the documents left by the stage before and the
folder with the other tables. Its result is written as Parquet and read again,
so a lost executor never repeats earlier stages.
"""

from hirelens.llm.decontamination import remove_contaminated
from hirelens.llm.mixing import mix_documents
from hirelens.llm.quality import keep_good
from hirelens.llm.sharding import shard_documents
from hirelens.llm.simhash import drop_near_duplicates
from hirelens.plans.storage import materialize


def quality_rules(spark, docs, sf_dir):
    """Documents that the learned quality rules accept."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark, docs, sf_dir):
    """One document of each group whose SimHash fingerprints are linked by at most four bits."""
    return drop_near_duplicates(docs, width=4, max_distance=4)


def decontamination(spark, docs, sf_dir):
    """Documents that share no ten-word window with a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark, docs, sf_dir):
    """Each document as often as the mix of sources takes it."""
    return mix_documents(docs)


def shards(spark, docs, sf_dir):
    """The mixed documents with their size, shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark, sf_dir):
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
