"""Sequence analysis jobs for downloaded FASTA files, each containing a few related DNA sequences."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import sequences
from millwright.operators.alignment import alignment_steps
from millwright.sources.formats import parse_fasta_records
from millwright.sources.tables import landed_files


def _load_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fasta_records(
        landed_files(spark, data_dir, "genomes").select("file_id", "body")
    )


def sequence_composition(
    spark: SparkSession, data_dir: str, motif: str = "GGT"
) -> DataFrame:
    """Compute each sequence's length, base counts, GC content, motif count and first motif position."""
    return sequences.sequence_composition(
        _load_sequences(spark, data_dir), "sequence", {"motif": motif}
    ).drop("sequence")


def sequence_peptides(
    spark: SparkSession, data_dir: str, longer_than: int = 20
) -> DataFrame:
    """Translate both strands of each sequence and rank peptides over ``longer_than`` residues, longest first."""
    return sequences.sequence_translate(
        _load_sequences(spark, data_dir).drop("seq_id", "description"),
        "sequence",
        longer_than + 1,
    )


def sequence_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Hamming distances and global alignment scores for the sequences in each file."""
    return sequences.sequence_pair_scores(
        _load_sequences(spark, data_dir), "file_id", "seq_no", "sequence"
    )


def sequence_kmer_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Count k-mer matches (dot plot points) for each pair of sequences in a file."""
    return sequences.kmer_matches(
        _load_sequences(spark, data_dir), "file_id", "seq_no", "sequence", k
    )


def sequence_alignment_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the sequences in each file and return runs of matched, deleted and inserted bases."""
    return alignment_steps(
        _load_sequences(spark, data_dir), "file_id", "seq_no", "sequence"
    )
