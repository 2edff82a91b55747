"""Strict parsers for file names and CSV fields. Malformed input yields NULL."""

from barloom.functions.numeric import finite_or_null

DATA_FILE_ENDING = ".csv"
SUBSTITUTE_ENDING = ".substitute"

# Spark's casts alone would also accept padding, dates such as 2019-1 and numbers such as 1d or 0x1p3.
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def file_name_to_ticker(file_name: str) -> str:
    """Extract the ticker from a file name of the form ``<ticker>.csv``."""
    stem_length = f"length({file_name}) - {len(DATA_FILE_ENDING)}"
    is_data_file = f"endswith({file_name}, '{DATA_FILE_ENDING}') AND {stem_length} > 0"
    return f"IF({is_data_file}, substr({file_name}, 1, {stem_length}), NULL)"


def ticker_to_file_name(ticker: str) -> str:
    """Return the name of a ticker's data file."""
    return f"concat({ticker}, '{DATA_FILE_ENDING}')"


def safe_file_name(file_name: str) -> str:
    """Replace an invalid file name, such as ``BRK/B.csv``, with one based on its SHA-256 hash."""
    is_valid = rf"octet_length({file_name}) <= 255 AND NOT {file_name} RLIKE r'[/\x00]|^\.{{0,2}}\z'"
    return (
        f"IF({is_valid}, {file_name}, sha2({file_name}, 256) || '{SUBSTITUTE_ENDING}')"
    )


def parse_date(field: str) -> str:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return f"IF({field} RLIKE r'{DATE_PATTERN}', try_cast({field} AS DATE), NULL)"


def parse_number(field: str) -> str:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = finite_or_null(f"try_cast({field} AS DOUBLE)")
    return f"IF({field} RLIKE r'{NUMBER_PATTERN}', {number}, NULL)"
