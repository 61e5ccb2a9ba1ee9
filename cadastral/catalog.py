"""The registry's dataset catalog.

Each monthly dump holds nine datasets. The catalog gives every dataset its
file name in the dump, the table it is stored as, its ordered columns and the
declared type of each column. Everything else in the package reads its
schemas from here, so a new dataset needs only a new entry.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared type names and the Spark types they map to. Dates arrive as
# yyyyMMdd text and are stored as calendar days.
TYPE_MAP = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}

# Fields equal to one of these texts (exact, case-sensitive, untrimmed) are
# NULL in the registry's dumps; the empty string is among them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Company size codes (porte_da_empresa) and their labels.
COMPANY_SIZE_LABELS = (
    ("00", "Não informado"),
    ("01", "Micro empresa"),
    ("03", "Empresa de pequeno porte"),
    ("05", "Demais"),
)

# Establishment registration status codes (situacao_cadastral) and labels.
REGISTRATION_STATUS_LABELS = (
    ("01", "Nula"),
    ("02", "Ativa"),
    ("03", "Suspensa"),
    ("04", "Inapta"),
    ("08", "Baixada"),
)

# Dates outside this range are NULL, as the registry's loaders never held them.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"


@dataclass(frozen=True)
class Dataset:
    """One registry dataset: dump name, stored table name and typed columns."""

    name: str
    table: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def field_count(self) -> int:
        """Number of fields a dump record of this dataset declares."""
        return len(self.columns)

    def columns_of_type(self, type_name: str) -> list[str]:
        return [c for c, t in self.columns if t == type_name]

    @property
    def key_column(self) -> str:
        return self.columns[0][0]

    def schema(self, with_period: bool = True) -> T.StructType:
        """Typed schema; with_period appends the year and month columns."""
        fields = [T.StructField(c, TYPE_MAP[t], True) for c, t in self.columns]
        if with_period:
            fields += [
                T.StructField("year", T.IntegerType(), True),
                T.StructField("month", T.IntegerType(), True),
            ]
        return T.StructType(fields)

    def raw_schema(self, with_period: bool = True) -> T.StructType:
        """All-text twin of schema(), as records arrive in the dump."""
        fields = [T.StructField(c, T.StringType(), True) for c, _ in self.columns]
        if with_period:
            fields += [
                T.StructField("year", T.IntegerType(), True),
                T.StructField("month", T.IntegerType(), True),
            ]
        return T.StructType(fields)


def _code_table(name: str, table: str) -> Dataset:
    return Dataset(name, table, (("codigo", "string"), ("descricao", "string")))


DATASETS: tuple[Dataset, ...] = (
    _code_table("Cnaes", "activity_codes"),
    _code_table("Municipios", "municipality_codes"),
    _code_table("Naturezas", "legal_form_codes"),
    _code_table("Qualificacoes", "partner_role_codes"),
    _code_table("Paises", "country_codes"),
    Dataset(
        "Simples",
        "tax_elections",
        (
            ("cnpj_basico", "string"),
            ("opcao_pelo_simples", "string"),
            ("data_de_opcao_pelo_simples", "date"),
            ("data_de_exclusao_do_simples", "date"),
            ("opcao_pelo_mei", "string"),
            ("data_de_opcao_pelo_mei", "date"),
            ("data_de_exclusao_do_mei", "date"),
        ),
    ),
    Dataset(
        "Empresas",
        "company_records",
        (
            ("cnpj_basico", "string"),
            ("razao_social", "string"),
            ("natureza_juridica", "string"),
            ("qualificacao_do_responsavel", "string"),
            ("capital_social_da_empresa", "double"),
            ("porte_da_empresa", "string"),
            ("ente_federativo_responsavel", "string"),
        ),
    ),
    Dataset(
        "Estabelecimentos",
        "establishment_records",
        (
            ("cnpj_basico", "string"),
            ("cnpj_ordem", "string"),
            ("cnpj_dv", "string"),
            ("identificador_matriz_filial", "string"),
            ("nome_fantasia", "string"),
            ("situacao_cadastral", "string"),
            ("data_situacao_cadastral", "date"),
            ("motivo_situacao_cadastral", "string"),
            ("nome_da_cidade_no_exterior", "string"),
            ("pais", "string"),
            ("data_inicio_atividade", "date"),
            ("cnae_fiscal_principal", "string"),
            ("cnae_fiscal_secundario", "string"),
            ("tipo_de_logradouro", "string"),
            ("logradouro", "string"),
            ("numero", "string"),
            ("complemento", "string"),
            ("bairro", "string"),
            ("cep", "string"),
            ("uf", "string"),
            ("municipio", "string"),
            ("ddd_1", "string"),
            ("telefone_1", "string"),
            ("ddd_2", "string"),
            ("telefone_2", "string"),
            ("ddd_do_fax", "string"),
            ("fax", "string"),
            ("correio_eletronico", "string"),
            ("situacao_especial", "string"),
            ("data_da_situacao_especial", "date"),
        ),
    ),
    Dataset(
        "Socios",
        "partner_records",
        (
            ("cnpj_basico", "string"),
            ("identificador_socio", "string"),
            ("nome_do_socio", "string"),
            ("cpf_cnpj_do_socio", "string"),
            ("qualificacao_do_socio", "string"),
            ("data_de_entrada_sociedade", "date"),
            ("pais", "string"),
            ("representante_legal", "string"),
            ("nome_do_representante", "string"),
            ("qualificacao_do_representante_legal", "string"),
            ("faixa_etaria", "string"),
        ),
    ),
)

BY_NAME = {d.name: d for d in DATASETS}
BY_TABLE = {d.table: d for d in DATASETS}

CODE_TABLES = tuple(d.table for d in DATASETS[:5])
RECORD_TABLES = tuple(d.table for d in DATASETS[5:])
ALL_TABLES = CODE_TABLES + RECORD_TABLES

# Archive names loaded by default each month: the code tables plus the first
# shard of the three sharded datasets.
DEFAULT_ARCHIVE_NAMES = (
    "Cnaes",
    "Municipios",
    "Naturezas",
    "Qualificacoes",
    "Paises",
    "Simples",
    "Empresas0",
    "Estabelecimentos0",
    "Socios0",
)


def dataset_of_name(name: str) -> Dataset:
    """Dataset of an archive name: the name with trailing shard digits removed."""
    return BY_NAME[name.rstrip("0123456789")]


def dataset(table_or_name: str) -> Dataset:
    if table_or_name in BY_TABLE:
        return BY_TABLE[table_or_name]
    return dataset_of_name(table_or_name)
