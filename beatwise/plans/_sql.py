"""SQL fragments shared by the DuckDB statements that restate the analyses."""

# Strict parse of 'MM/dd/yyyy hh:mm:ss a': the pattern check rejects the unpadded dates that
# DuckDB's strptime would otherwise accept.
STRICT_TS = ("(CASE WHEN regexp_full_match({c}, "
             "'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
             "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END)")


def strict_ts(col: str) -> str:
    return STRICT_TS.format(c=col)


def strict_year(col: str) -> str:
    return f"CAST(year({strict_ts(col)}) AS INTEGER)"


def strict_date(col: str) -> str:
    return f"CAST({strict_ts(col)} AS DATE)"


# 1 when the status contains neither open marker (case-sensitive), NULL status counting as open.
CLOSED = ("(CASE WHEN {c} IS NULL OR contains({c}, 'UNK') OR contains({c}, 'Invest Cont') "
          "THEN 0 ELSE 1 END)")


def closed(col: str = "status") -> str:
    return CLOSED.format(c=col)


# Median income text to a 32-bit float: drop '$' and ',', trim, accept a plain decimal only.
AMOUNT = ("(CASE WHEN regexp_full_match(trim(regexp_replace({c}, '[$,]', '', 'g')), "
          "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
          "THEN TRY_CAST(trim(regexp_replace({c}, '[$,]', '', 'g')) AS FLOAT) END)")


def amount(col: str = "median_income") -> str:
    return AMOUNT.format(c=col)


# Code-book line split at its first blank.
BOOK_CODE = "(CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, 1, strpos({c}, ' ') - 1) ELSE {c} END)"
BOOK_DESC = "(CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, strpos({c}, ' ') + 1) END)"


def book_code(col: str = "value") -> str:
    return BOOK_CODE.format(c=col)


def book_desc(col: str = "value") -> str:
    return BOOK_DESC.format(c=col)


# Age bands (upper bounds exclusive); NULL ages fall to the last band.
def band_label(col: str = "victim_age") -> str:
    return (f"(CASE WHEN {col} < 18 THEN 'under 18' WHEN {col} < 25 THEN '18 - 24' "
            f"WHEN {col} < 65 THEN '25 - 64' ELSE '65 and older' END)")


def band_category(col: str = "victim_age") -> str:
    return (f"(CASE WHEN {col} < 18 THEN 'Minor' WHEN {col} < 25 THEN 'Young Adult' "
            f"WHEN {col} < 65 THEN 'Adult' ELSE 'Senior' END)")
