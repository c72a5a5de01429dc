"""Enterprise record schema and risk model configuration."""

from fractions import Fraction

CODE_COLUMNS = (
    "enterprise_type",
    "registry",
    "postcode",
    "industry_code",
    "industry_sector",
    "jurisdiction",
    "status",
    "category",
)
TIME_COLUMNS = ("term_from", "term_to", "founded", "approved", "cancelled")
TEXT_COLUMNS = (*CODE_COLUMNS, "scope", *TIME_COLUMNS)

TAX_COLUMNS = ("vat", "income_tax", "stamp_tax", "education_fee", "urban_tax")
CAPITAL_AND_TAX_COLUMNS = ("capital", *TAX_COLUMNS)
BALANCE_PREFIXES = ("assets", "debt", "cash", "receivables", "inventory", "reserve")
BALANCE_COLUMNS = tuple(
    f"{prefix}_{suffix}" for prefix in BALANCE_PREFIXES for suffix in ("begin", "end")
)
AMOUNT_COLUMNS = ("capital", "investment", *TAX_COLUMNS, *BALANCE_COLUMNS)

RECORD_COLUMNS = (*TEXT_COLUMNS, *AMOUNT_COLUMNS)

# Ratio features, as (numerator, denominator).
RATIO_PAIRS = (
    ("vat", "total_tax"),
    ("income_tax", "total_tax"),
    ("stamp_tax", "total_tax"),
    ("education_fee", "total_tax"),
    ("urban_tax", "total_tax"),
    ("education_fee", "urban_tax"),
    ("education_fee", "vat"),
    ("income_tax", "investment"),
    ("income_tax", "capital"),
    ("vat", "capital"),
    ("vat", "investment"),
    ("total_tax", "investment"),
    ("total_tax", "capital"),
    ("total_tax", "scope_count"),
    ("investment", "scope_count"),
    ("capital", "scope_count"),
    ("investment", "capital"),
)
RATIO_COLUMNS = tuple(
    f"{numerator}_per_{denominator}" for numerator, denominator in RATIO_PAIRS
)
DERIVED_COLUMNS = ("scope_count", "total_tax", *RATIO_COLUMNS)
DELTA_COLUMNS = tuple(f"{prefix}_delta" for prefix in BALANCE_PREFIXES)

# Maximum bins per scorecard feature, and minimum labelled rows per bin.
MAX_BINS = 25
MAX_BINS_BY_COLUMN = dict.fromkeys(TEXT_COLUMNS, MAX_BINS) | {
    "registry": 14,
    "industry_sector": 18,
    "jurisdiction": 14,
    "status": 5,
    "category": 5,
    "cancelled": 21,
}
MIN_BIN_ROWS = 9

# Screening uses coarser bins and keeps the features whose AUC is above the threshold.
SCREENING_COLUMNS = (*CODE_COLUMNS, *TIME_COLUMNS)
SCREENING_BINS = 10
SCREENING_MIN_BIN_FRACTION = Fraction(1, 1000)
SCREENING_AUC_THRESHOLD = 0.55

# KNN imputation: number of neighbours, and the order in which columns are imputed.
IMPUTATION_NEIGHBOURS = 35
IMPUTATION_ORDER = (
    "stamp_tax",
    "capital",
    "vat",
    "income_tax",
    "education_fee",
    "urban_tax",
)

# Weights of the first and the second model in a blend.
BLEND_WEIGHTS = (0.55, 0.45)

# An enterprise's latest filing is the one that sorts highest on these columns.
LATEST_FILING_ORDER = ("filed_at", "filing_id")

# Placeholder category for missing codes.
MISSING_TEXT = "nan"

# Source CSV header mappings. Balance headers consist of a prefix and a period suffix.
SOURCE_COLUMN_MAP = {
    "ID": "id",
    "Label": "label",
    "企业类型": "enterprise_type",
    "登记机关": "registry",
    "邮政编码": "postcode",
    "行业代码": "industry_code",
    "行业门类": "industry_sector",
    "管辖机关": "jurisdiction",
    "企业状态": "status",
    "企业类别": "category",
    "经营范围": "scope",
    "经营期限自": "term_from",
    "经营期限至": "term_to",
    "成立日期": "founded",
    "核准日期": "approved",
    "注销时间": "cancelled",
    "注册资本": "capital",
    "投资总额": "investment",
    "增值税": "vat",
    "企业所得税": "income_tax",
    "印花税": "stamp_tax",
    "教育费": "education_fee",
    "城建税": "urban_tax",
}
SOURCE_PREFIX_MAP = {
    "资产": "assets",
    "负债": "debt",
    "现金": "cash",
    "应收": "receivables",
    "存货": "inventory",
    "储备": "reserve",
}
SOURCE_PERIOD_SUFFIX_MAP = {"年初数": "_begin", "年末数": "_end"}
