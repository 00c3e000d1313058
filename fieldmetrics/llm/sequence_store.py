"""On-disk storage for packed training sequences.

The directory is a token store (see ``token_store``) with one entry per sequence, plus two tables.
``pieces`` records the location of each document chunk, which trainers also use to build attention
masks. ``certificates`` records how close the packing is to optimal.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmetrics.llm import packing
from fieldmetrics.llm.token_store import TokenStore
from fieldmetrics.llm.tokenizing import DocumentEncoder
from fieldmetrics.storage import scratch

_ID_BYTES = 4


@dataclass(frozen=True)
class SequenceStore:
    """A handle to an existing sequence store. Its directory must be accessible to all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, encoder: DocumentEncoder, capacity: int
    ) -> "SequenceStore":
        """Tokenize each document once, pack the chunks by length, and write the assembled sequences.

        Edge cases are handled as in :func:`packing.tokenize_and_chunk`. Empty input gives an empty store.
        ``pieces`` is written last and marks the store as complete. Existing stores are never overwritten.
        """
        with scratch(docs.sparkSession):
            packed = packing.pack(
                packing.tokenize_and_chunk(docs, encoder, capacity, encoder.id_type),
                capacity,
            )
            sequences = packing.assemble_sequences(packed.pieces).withColumnRenamed(
                "sequence_id", "doc_id"
            )
            TokenStore.write_encoded(sequences, folder, encoder.id_type)
            packed.certificates.write.parquet(f"{folder}/certificates")
            packed.pieces.drop("ids").write.parquet(f"{folder}/pieces")
        return cls(docs.sparkSession, folder)

    def pieces(self) -> DataFrame:
        """Return chunk metadata, including ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence."""
        return self.spark.read.parquet(f"{self.folder}/pieces")

    def certificates(self) -> DataFrame:
        """Return the packing's optimality certificates. See :class:`packing.Packing`."""
        return self.spark.read.parquet(f"{self.folder}/certificates")

    def read(self, sequence_ids: DataFrame | None = None) -> DataFrame:
        """Read ``sequence_id``, ``n_tokens`` and ``ids``, optionally filtered to ``sequence_ids``."""
        entry_ids = (
            None
            if sequence_ids is None
            else sequence_ids.select(F.col("sequence_id").alias("doc_id"))
        )
        sequences = TokenStore(self.spark, self.folder).read(entry_ids)
        return sequences.select(F.col("doc_id").alias("sequence_id"), "n_tokens", "ids")

    def read_pieces(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read chunks with ``ids`` sliced from their sequences, optionally filtered to ``doc_ids``."""
        chunks = self.pieces()
        if doc_ids is not None:
            chunks = chunks.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        chunk_token_ids = F.substring(
            "ids", F.col("offset") * _ID_BYTES + 1, F.col("length") * _ID_BYTES
        )
        sequences = self.read(None if doc_ids is None else chunks)
        return chunks.join(sequences, "sequence_id").select(
            *chunks.columns, chunk_token_ids.alias("ids")
        )
