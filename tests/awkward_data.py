"""Generate a small edge-case dataset with frequent nulls, duplicates, key collisions and boundary dates.

All values are synthetic, including the taxpayer numbers (CPFs) and the malformed lines.
"""

import hashlib
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from balcao.sources import raw, schemas
from tests.support import write_table

INPUT_TABLES = (
    raw.SALES,
    raw.RECENT_SALES,
    raw.FEED,
    raw.EXPORT_LINES,
    raw.CUSTOMER_REGISTRY,
    raw.PRODUCT_CATALOGUE,
    raw.MEDIA_COSTS,
    raw.METRIC_REQUESTS,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# Dates on both sides of every boundary: calendar, periods, recency segments, backfill and window.
HISTORICAL_DATES = (
    "2021-12-31",
    "2022-01-01",
    "2022-11-30",
    "2022-12-30",
    "2022-12-31",
    "2023-07-01",
    "2023-09-30",
    "2023-10-01",
    "2023-10-02",
    "2023-11-30",
)
RECENT_DATES = (
    "2023-12-01",
    "2023-12-17",
    "2023-12-18",
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2025-01-05",
)

CPF_NUMBERS = (123, *range(11_111_111_100, 11_111_111_130))
SKUS = (
    "SKU-1",
    "SKU-12",
    "KIT-1",
    "SKU",
    "",
    "SKU-é",
    "SKU-Z",
    *(f"SKU-9{n}" for n in range(8)),
)
AMOUNTS = ("0", "0.01", "-5.50", "10", "10", "19.99", "33.33", "250000.75")

ORDER_VALUES = {
    "cod_un_negocio": ("UN-1", "UN-2"),
    "dt_hora_venda": (
        "2023-11-05 01:30:00",
        "2023-03-12 02:30:00",
        "2023-12-31 23:59:59.999999",
    ),
    "cod_ciclo": (
        "202201",
        "202201",
        "202301",
        "202217",
        "202317",
        "2023",
        "202317\n",
        "tbd",
    ),
    "des_ciclo": (
        "NATAL",
        " NATAL\t",
        "SEM INFO",
        f"{NO_BREAK_SPACE}SEM INFO",
        "sem info",
        "",
    ),
    "regiao": ("NORDESTE", "NORDESTE", "SUL", "Sul ", ""),
    "uf": ("BA", "B", "PR", ""),
    "des_cidade": ("Vila", "AVila", "vila", "", "Água"),
    "des_canal_venda_final": ("Site", "Site", "App", "Mktp In", "site", ""),
    "fonte_de_trafego_nivel_1": (
        "1. Pagos",
        "2. Não Pagos",
        "3. CRM",
        "4. Brand Awareness",
        "5. Outros",
        "",
    ),
    "des_midia_canal": (
        "GOOGLE_ads",
        "facebook",
        " Salesfoce\n",
        f"ChatGPT{WIDE_SPACE}",
        " ",
        "x=000.000.001-23",
    ),
    "des_cupom": (None, None, "DEZ", "dez", "", "11111111105"),
    "flg_pedidos_cd": (0, 1, None),
    "flg_pedidos_pickup": (0, 0, 1, None),
}
ITEM_VALUES = {
    "cod_material": SKUS,
    "apresentacao_combo": ("COMBO", f"combo{NO_BREAK_SPACE}", "individual", "", "kit"),
    "marca_ind": ("MARCA-1", "MARCA-2", "Marca-Á"),
    "categoria_final_nivel1": ("CAT-1", "CAT-2"),
}
STATUS_VALUES = {
    "status_oms": ("3. Faturado", "3. Faturado", "4. Cancelado", "4. cancelado"),
    "flg_faturada": (1, 1, 1, 1, 0, 2),
    "flg_aprovada": (1, 1, 1, 1, 1, 0),
    "vlr_receita_faturada": AMOUNTS,
    "vlr_venda_pago": AMOUNTS,
    "vlr_venda_desconto": AMOUNTS,
    "vlr_receita_bruta_omni": ("0", "-0.42"),
}


def write_empty_tables(data_dir: Path) -> str:
    for table in INPUT_TABLES:
        write_table(table.path(str(data_dir)), [], table.columns)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    generator = _TestDataGenerator(random.Random(seed))
    sales = generator.sales()
    rows_by_table = {
        raw.SALES.name: sales,
        raw.RECENT_SALES.name: generator.recent_sales(sales),
        raw.FEED.name: generator.feed(sales),
        raw.EXPORT_LINES.name: generator.export_lines(sales),
        raw.CUSTOMER_REGISTRY.name: generator.registry(),
        raw.PRODUCT_CATALOGUE.name: generator.catalogue(),
        raw.MEDIA_COSTS.name: generator.costs(),
        raw.METRIC_REQUESTS.name: generator.requests(),
    }
    for table in INPUT_TABLES:
        write_table(table.path(str(data_dir)), rows_by_table[table.name], table.columns)
    return str(data_dir)


class _TestDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def pick(self, options: dict, null_rate: float = 0.06) -> dict:
        choice = self.chance.choice
        rand = self.chance.random
        return {
            name: None if rand() < null_rate else choice(values)
            for name, values in options.items()
        }

    def customer(self) -> dict:
        cpf = self.chance.choice(CPF_NUMBERS)
        digest = hashlib.md5(f"{cpf:011}".encode()).hexdigest()
        return self.pick(
            {"cpf_consumidor_full": [cpf], "cpf_hash": [digest] * 6 + [digest.upper()]}
        )

    def order(self, order_id: str | None, dates: tuple[str, ...]) -> list[dict]:
        order_fields = {
            "cod_pedido": order_id,
            **self.pick({**ORDER_VALUES, "dt_venda": dates}),
            **self.customer(),
        }
        items = []
        for _ in range(self.chance.choice((1, 1, 2, 3, 5, 14))):
            item = {
                **order_fields,
                **self.pick(ITEM_VALUES),
                **self.pick(STATUS_VALUES),
            }
            default_parent = f"PAI-{item['cod_material']}"
            conflicting_parents = {
                "SKU-1": ("PAI-23", "PAI-7"),
                "SKU-12": ("PAI-3", "PAI-7"),
                "KIT-1": ("PAI-23", "P"),
            }
            item |= self.pick(
                {
                    "cod_material_pai": conflicting_parents.get(
                        item["cod_material"], [default_parent]
                    )
                }
            )
            items.append(
                self.altered(item, dates) if self.chance.random() < 0.1 else item
            )
        return items

    def altered(self, item: dict, dates: tuple[str, ...] = RECENT_DATES) -> dict:
        options = {**ORDER_VALUES, **STATUS_VALUES, "dt_venda": dates}
        column = self.chance.choice(
            [*options, *STATUS_VALUES, "dt_venda", "cpf_hash", "cpf_hash"]
        )
        return {
            **item,
            **(
                self.customer()
                if column == "cpf_hash"
                else self.pick({column: options[column]}, 0.2)
            ),
        }

    def orders(self, order_numbers: range, dates: tuple[str, ...]) -> list[dict]:
        return [
            item
            for order_id in [None, *(f"PED-{n}" for n in order_numbers)]
            for item in self.order(order_id, dates)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.chance.sample(rows, len(rows) // 10)
            + [self.chance.choice(rows)] * 30
        )
        return self.chance.sample(rows, len(rows))

    def sales(self) -> list[dict]:
        return self.with_repeats(
            self.orders(range(200), HISTORICAL_DATES + RECENT_DATES)
        )

    def recent_sales(self, sales: list[dict]) -> list[dict]:
        dates = RECENT_DATES[:-1]
        sampled = [
            item
            for item in sales
            if item["dt_venda"] in dates and self.chance.random() < 0.95
        ]
        mutated = [
            self.altered(item, dates) if self.chance.random() < 0.4 else item
            for item in sampled
        ]
        return self.with_repeats(mutated + self.orders(range(185, 220), dates))

    def feed(self, sales: list[dict]) -> list[dict]:
        events = []
        for item in self.chance.sample(sales, 120) + self.orders(
            range(195, 225), RECENT_DATES
        ):
            for _ in range(self.chance.randint(1, 5)):
                item = self.altered(item)
                event_time = datetime(2024, 1, 1) + timedelta(
                    hours=self.chance.randrange(0, 120, 6)
                )
                event_time -= timedelta(microseconds=self.chance.choice((0, 0, 1)))
                load_date = date(2024, 1, self.chance.choice((1, 2, 3, 14, 15)))
                events.append({**item, "ts_evento": event_time, "dt_carga": load_date})
        event_ids = self.chance.sample(range(len(events)), len(events))
        return self.with_repeats(
            [
                {**event, "id_evento": n}
                for event, n in zip(events, event_ids, strict=True)
            ]
        )

    def export_lines(self, sales: list[dict]) -> list[dict]:
        edge_cases = (
            "1,5",
            "1.005",
            " 1",
            "+1",
            "1e3",
            "1.",
            "٣",
            "1\n",
            "9" * 19,
            "2147483648",
            "-2147483648",
            "007",
        )
        edge_cases += (
            "2023-02-30",
            "2024-02-29",
            "2023-1-1",
            "2023-12-01 24:00:00",
            "2023-12-01T10:00:00",
            '"1"',
        )
        lines = [
            ";".join(schemas.SALES),
            "cod_un_negocio",
            None,
            "",
            ";" * 27,
            ";" * 28,
            ";" * 29,
        ]
        non_string_indices = [
            index
            for index, dtype in enumerate(schemas.SALES.values())
            if dtype != "string"
        ]
        for item in sales[:400]:
            fields = [
                "" if item[name] is None else str(item[name]) for name in schemas.SALES
            ]
            if self.chance.random() < 0.7:
                fields[self.chance.choice(non_string_indices)] = self.chance.choice(
                    edge_cases
                )
            lines.append(";".join(fields))
        numbered_lines = enumerate(self.with_repeats(lines))
        return [
            {"id_linha": n, "nome_arquivo": f"parte_{n % 3}.csv", "linha": line}
            for n, line in numbered_lines
        ]

    def registry(self) -> list[dict]:
        options = {name: ORDER_VALUES[name] for name in ("regiao", "uf", "des_cidade")}
        options |= {
            "ts_atualizacao": ("2023-01-01 00:00:00", "2023-06-01 00:00:00"),
            "flg_exclusao": [0] * 8 + [1],
        }
        return [
            {
                "id_registro": n,
                "cpf_hash": self.customer()["cpf_hash"],
                **self.pick(options, 0.2),
            }
            for n in range(60)
        ]

    def catalogue(self) -> list[dict]:
        nfd_name = "Loc\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o Ne\N{COMBINING ACUTE ACCENT}voa"
        names = (
            "Loção Névoa",
            "NEVOA-locao  50ml",
            nfd_name,
            "Loção Névoas",
            "loçãonévoa",
            "Loção_Névoa",
            None,
        )
        options = {
            "marca": ITEM_VALUES["marca_ind"],
            "categoria": ("CAT-1",),
            "vlr_preco_lista": AMOUNTS,
        }
        return [
            {
                "cod_material": sku,
                "cod_material_pai": f"PAI-{sku}",
                "nome_produto": names[n % 7],
                **self.pick(options),
            }
            for n, sku in enumerate(("SKU-NOVO", *SKUS[:-2]))
        ]

    def costs(self) -> list[dict]:
        options = {
            name: ORDER_VALUES[name]
            for name in schemas.MEDIA_COSTS
            if name in ORDER_VALUES
        }
        options |= {
            "dt_custo": (*HISTORICAL_DATES, "2023-02-10"),
            "vlr_investimento": AMOUNTS,
        }
        return self.with_repeats(
            [{"id_custo": n, **self.pick(options)} for n in range(150)]
        )

    def requests(self) -> list[dict]:
        metrics = (
            "faturamento",
            "receita_bruta",
            "desconto_total",
            "pedidos",
            "clientes_distintos",
            "Pedidos",
        )
        metrics += (
            "itens_vendidos",
            "pedidos_cancelados",
            "ticket_medio",
            "desconto_medio_pct",
        )
        options = {
            "metrica": (*metrics, "taxa_cancelamento_pct"),
            "agrupar_por": (
                None,
                None,
                "ano_mes",
                "marca",
                "estado",
                "des_ciclo",
                "cpf_consumidor_full",
            ),
            "periodo": (
                None,
                None,
                "flg_ontem",
                "flg_ly_hoje",
                "flg_mes_atual",
                "flg_ly_ano",
                "flg_amanha",
            ),
            "filtro_campo": (None, "regiao", "regiao", "regiao", "ano_mes", "cidade"),
            "filtro_valor": (None, "NORDESTE", "SUL", "", "SUL' OR '1'='1"),
        }
        return [{"id_consulta": n, **self.pick(options)} for n in range(150)]
