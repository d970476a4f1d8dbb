"""Column names of the funnel tables, in their stored order."""

# The thirteen lead fields of a raw lead record, as delivered.
LEAD_FIELDS = (
    "id",
    "lead_created_date",
    "mql_created_date",
    "sal_created_date",
    "lead_created_month",
    "campaign_last_touch",
    "identifier_last_touch",
    "account_last_touch",
    "icp_score",
    "lead_type",
    "country",
    "converted_to_mql",
    "converted_to_sal",
)

# Arrival bookkeeping carried by the bronze lead table.
ARRIVAL_FIELDS = ("source_file", "received_at")

RAW_FUNNEL_COLUMNS = LEAD_FIELDS + ARRIVAL_FIELDS

# What settles ties between records of a lead with the same creation instant, as far as a table has it.
TIE_BREAKERS = ("received_at", "source_file", "source_line")

# The five fields of a long-form goal row.
GOAL_FIELDS = ("data", "conta", "perfil", "etapa", "meta")

# Text dimensions copied unchanged from raw to silver.
TEXT_DIMENSIONS = (
    "campaign_last_touch",
    "identifier_last_touch",
    "account_last_touch",
    "icp_score",
    "lead_type",
    "country",
)

SILVER_COLUMNS = (
    "lead_id",
    "lead_created_at",
    "mql_created_at",
    "sal_created_at",
    "lead_created_month",
) + TEXT_DIMENSIONS + ("converted_to_mql", "converted_to_sal")

# The grain of the daily delivery table.
GOLD_KEY = ("referencia_data", "referencia_mes", "account", "icp_score", "lead_type", "country")

# Month-to-date partitions: the gold key without the day.
MONTH_GROUP = ("referencia_mes", "account", "icp_score", "lead_type", "country")

DAILY_METRIC_COLUMNS = GOLD_KEY + (
    "qtd_leads",
    "qtd_mql",
    "qtd_sal",
    "qtd_emails_unicos",
    "ultimo_horario_conversao",
)

GOAL_ATTACH_COLUMNS = (
    "meta_leads_diaria",
    "meta_mql_diaria",
    "meta_sal_diaria",
    "meta_leads_mensal",
    "meta_mql_mensal",
    "meta_sal_mensal",
)

GOLD_COLUMNS = DAILY_METRIC_COLUMNS + GOAL_ATTACH_COLUMNS + (
    "mtd_leads",
    "mtd_mql",
    "mtd_sal",
    "taxa_conv_lead_mql",
    "taxa_conv_mql_sal",
)

DAILY_GOAL_COLUMNS = (
    "mes_meta",
    "conta",
    "perfil",
    "goal_leads",
    "goal_mql",
    "goal_sal",
    "meta_leads_diaria",
    "meta_mql_diaria",
    "meta_sal_diaria",
)

# Funnel stages as they are spelled in the goal table, with the goal column each feeds.
GOAL_STAGES = (("Lead", "goal_leads"), ("MQL", "goal_mql"), ("SAL", "goal_sal"))

# Allowed ideal-customer-profile grades.
ICP_GRADES = ("A", "B", "C", "D")

# Zone whose wall-clock time the reports use.
REPORT_ZONE = "America/Sao_Paulo"

GOLD_DDL = (
    "referencia_data date, referencia_mes date, account string, icp_score string, "
    "lead_type string, country string, qtd_leads bigint, qtd_mql bigint, qtd_sal bigint, "
    "qtd_emails_unicos bigint, ultimo_horario_conversao string, meta_leads_diaria double, "
    "meta_mql_diaria double, meta_sal_diaria double, meta_leads_mensal double, "
    "meta_mql_mensal double, meta_sal_mensal double, mtd_leads bigint, mtd_mql bigint, "
    "mtd_sal bigint, taxa_conv_lead_mql double, taxa_conv_mql_sal double"
)
