"""Column mapping for the membership sales feed, used by extract jobs by default."""

from loadbay.functions.values import AMOUNT_TYPE
from loadbay.specs.mapping import MappedColumn, Mapping

# Maps the source headers sent by the clubs to base table columns.
SALES = Mapping(
    columns=(
        MappedColumn("CLUB NAME", "clubname"),
        MappedColumn("CLUB NO", "clubno"),
        MappedColumn("CLUB REGION", "regionno"),
        MappedColumn("GROUP", "groupcode"),
        MappedColumn("SUB GROUP", "subgroupcode"),
        MappedColumn("AGENT", "agenttype"),
        MappedColumn("CAMPAIGN", "campaigncode"),
        MappedColumn("CAMPAIGN TYPE", "campaigntype"),
        MappedColumn("TRAN DATE", "transactiondate", "date"),
        MappedColumn("ADMIN FEE", "adminfee", AMOUNT_TYPE),
        MappedColumn("PRIMARY", "primaryindicator"),
        MappedColumn("ADULT", "adultindicator"),
        MappedColumn("DEPENDENT", "dependantindicator"),
        MappedColumn("IND PLUS", "plusproductindicator"),
        MappedColumn("FAM PLUS", "familyplusindicator"),
        MappedColumn("IND-PREMIER", "premierproductindicator"),
        MappedColumn("FAM PREMIER", "familypremierindicator"),
        MappedColumn("RV/CYL", "rvcyiindicator"),
        MappedColumn("A/R", "arindicator"),
        MappedColumn("MEMBER #", "memberno"),
        MappedColumn("SALES REGION", "salesregion"),
        MappedColumn("DO", "officeno"),
        MappedColumn("DO NAME", "officename"),
        MappedColumn("EMPLOYEE #", "employeeno"),
        MappedColumn("AGENT ID", "agentid"),
        MappedColumn("JOB", "jobcode"),
        MappedColumn("ROLE", "rolecode"),
        MappedColumn("TRANS", "transtype"),
        MappedColumn(None, "extract_t", "timestamp_ntz"),
    ),
    date_column="transactiondate",
)

# Sales have no primary key. These columns are the closest approximation of a natural key for a transaction.
TRANSACTION_KEY = ("memberno", "transactiondate", "transtype")

FLAG_COLUMNS = tuple(name for name in SALES.names if name.endswith("indicator"))

# Categorical columns whose values come from slowly changing code lists.
CODE_COLUMNS = (
    *("clubno", "regionno", "agenttype", "campaigncode", "campaigntype"),
    *("salesregion", "officeno", "jobcode", "rolecode", "transtype"),
)
