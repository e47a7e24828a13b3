"""Data quality queries that detect issues the conversion does not catch, and suggest fixes."""

from pyspark.sql import DataFrame, SparkSession

from regatlas.analysis import addresses, authoring, bits, conformance, names
from regatlas.jobs.export import get_xml_folder
from regatlas.plans.components import write_xml
from regatlas.sources.store import Store
from regatlas.storage.scratch import create_output_folder


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Match each missing column to the header that is most likely a misspelling of it."""
    return authoring.header_drift(Store.read(spark, folder))


def suggest_block_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the unused sheet with the closest name for each unmapped block."""
    return authoring.suggest_block_sheets(Store.read(spark, folder))


def inherited_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find blank cells that are forward-filled from a different register."""
    return authoring.inherited_cells(Store.read(spark, folder).register_rows)


def array_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find sequences of individually declared registers that one array declaration could replace."""
    return authoring.array_candidates(Store.read(spark, folder).register_rows)


def largest_expansions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 array declarations by expanded row count."""
    return authoring.largest_expansions(Store.read(spark, folder).register_rows)


def consensus_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields whose access type differs from that of nearly all fields with the same name."""
    return authoring.consensus_deviations(Store.read(spark, folder).register_rows)


def name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate block, register and field names within the same scope."""
    return names.name_clashes(Store.read(spark, folder))


def invalid_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that are not valid identifiers, each with a sanitized alternative."""
    return names.invalid_names(Store.read(spark, folder))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find component identities declared by multiple files, and flag whether their registers differ."""
    return names.find_identity_conflicts(Store.read(spark, folder))


def absolute_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the absolute address of every mapped register."""
    return addresses.compute_absolute_addresses(Store.read(spark, folder))


def overlapping_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of blocks with overlapping address ranges in the same memory map."""
    return addresses.find_overlapping_blocks(Store.read(spark, folder).address_rows)


def overlapping_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Find registers whose byte range overlaps another register in the same sheet."""
    return addresses.overlapping_registers(Store.read(spark, folder).register_rows)


def misplaced_registers(spark: SparkSession, folder: str) -> DataFrame:
    """Find registers that exceed their block's range, have a nonstandard size or are misaligned."""
    return addresses.find_misplaced_registers(Store.read(spark, folder))


def free_address_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the unused byte ranges in each block that are available for new registers."""
    return addresses.find_free_address_ranges(Store.read(spark, folder))


def bit_range_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields whose bit range is malformed, reversed or inconsistent with their width."""
    return bits.bit_range_faults(Store.read(spark, folder).register_rows)


def register_bit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find registers with overlapping fields or undeclared bits."""
    return bits.register_bit_coverage(Store.read(spark, folder).register_rows)


def reset_value_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find reset values that are non-numeric or overflow their field."""
    return bits.reset_value_faults(Store.read(spark, folder).register_rows)


def register_reset_words(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each register's reset word and bit masks, for use in reset and read-write tests."""
    return bits.register_reset_words(Store.read(spark, folder).register_rows)


def check_standard_conformance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the workbooks and report the IEEE 1685-2014 violations in each exported document."""
    output = output or create_output_folder(spark, "conformance")
    xml_names = write_xml(spark, folder, output).select("xml_name")
    return conformance.check_conformance(
        spark, get_xml_folder(output), output, xml_names
    )
