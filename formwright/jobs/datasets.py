"""The raw tables that the jobs read, with their declared keys, list columns and dependencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formwright.model import Declarations, MultivaluedDependency, NormalForm
from formwright.parallel import spread
from formwright.plans.merge import ChangeFeedSpec
from formwright.plans.normalize import Normalization, normalize
from formwright.sources import files
from formwright.sources.archive import unpack_files
from formwright.sources.scratch import new_scratch_path
from formwright.sources.tables import Dataset, read_table

CAFE_ORDERS = Dataset(
    "cafe_orders",
    """order_id bigint, order_date string, promocode_used string, total_cost string,
    total_drink_cost string, total_food_cost string, customer_id bigint, customer_name string,
    drink_id bigint, drink_name string, drink_size string, drink_quantity bigint, milk string,
    drink_ingredient string, drink_allergen string, food_id bigint, food_name string,
    food_quantity bigint, food_ingredient string, food_allergen string""",
    Declarations(
        key=["order_id", "drink_id", "food_id"],
        fds=[
            (
                "order_id",
                [
                    "order_date",
                    "promocode_used",
                    "total_cost",
                    "total_drink_cost",
                    "total_food_cost",
                    "customer_id",
                ],
            ),
            ("customer_id", "customer_name"),
            ("drink_id", ["drink_name", "drink_ingredient", "drink_allergen"]),
            ("food_id", ["food_name", "food_ingredient", "food_allergen"]),
            (["order_id", "drink_id"], ["drink_size", "drink_quantity", "milk"]),
            (["order_id", "food_id"], "food_quantity"),
        ],
        mvds=[
            MultivaluedDependency(
                "order_id", "drink_id", ["order_id", "drink_id", "food_id"]
            )
        ],
        lists=[
            "promocode_used",
            "drink_ingredient",
            "drink_allergen",
            "food_ingredient",
            "food_allergen",
        ],
    ),
)

ENROLMENTS = Dataset(
    "enrolments",
    """student_id bigint, first_name string, last_name string, course string, professor string,
    professor_email string, course_start string, course_end string, class_room string""",
    Declarations(
        key=["student_id", "course"],
        fds=[
            ("student_id", ["first_name", "last_name"]),
            ("course", ["course_start", "course_end"]),
            ("professor", "professor_email"),
            (["course", "professor"], "class_room"),
        ],
        lists=[],
    ),
)

ENROLMENT_CHANGES = Dataset(
    "enrolment_changes",
    f"""change_id bigint, changed_at timestamp_ntz, logged_at timestamp_ntz, withdrawn boolean,
    {ENROLMENTS.schema}""",
    Declarations(key="change_id", fds=ENROLMENTS.declared.fds, lists=[]),
)

ENROLMENT_FEED = ChangeFeedSpec(
    ENROLMENTS.declared.key, ("changed_at", "change_id"), deleted="withdrawn"
)

TUTORIALS = Dataset(
    "tutorials",
    "student_id bigint, subject string, tutor_id bigint, weekly_hours int",
    Declarations(
        key=["student_id", "subject"], fds=[("tutor_id", "subject")], lists=[]
    ),
)

COURSE_BOOKS = Dataset(
    "course_books",
    "course string, professor string, textbook string",
    Declarations(
        key=["course", "professor", "textbook"],
        mvds=[("course", "professor")],
        lists=[],
    ),
)

MENU_OPTIONS = Dataset(
    "menu_options",
    "shop_id bigint, drink_id bigint, drink_size string, milk string, syrup string",
    Declarations(
        key=["shop_id", "drink_id", "drink_size", "milk", "syrup"],
        mvds=[
            (["shop_id", "drink_id"], "drink_size"),
            (["shop_id", "drink_id"], "milk"),
        ],
        lists=[],
    ),
)

MILK_MVD = MultivaluedDependency(["shop_id", "drink_id"], "milk")

DEAL_COLUMNS = ("shop_id", "supplier_id", "ingredient")
DEAL_PAIRS = (
    ("shop_id", "supplier_id"),
    ("shop_id", "ingredient"),
    ("supplier_id", "ingredient"),
)

SUPPLY_DEALS = Dataset(
    "supply_deals",
    "shop_id bigint, supplier_id bigint, ingredient string",
    Declarations(key=DEAL_COLUMNS, jds=[DEAL_PAIRS], lists=[]),
)

DELIVERIES = Dataset(
    "deliveries",
    """delivery_id bigint, delivered_at timestamp_ntz, shop_id bigint, shop_name string,
    town string, district string, province string, supplier_id bigint, supplier_name string,
    supplier_contact struct<email:string,extension:int>, ingredient string, chilled boolean,
    quantity int, unit_price decimal(10,2), lot_codes array<string>, handling string,
    remark string""",
    Declarations(
        key="delivery_id",
        fds=[
            ("shop_id", ["shop_name", "town"]),
            ("town", "district"),
            ("district", "province"),
            ("supplier_id", ["supplier_name", "supplier_contact"]),
            ("ingredient", "chilled"),
        ],
        lists=["lot_codes"],
    ),
)

EXAM_SLOTS = Dataset(
    "exam_slots",
    "session_id bigint, examiner string, subject string, room string, exam_form string",
    Declarations(
        key=["session_id", "examiner", "subject", "room", "exam_form"], lists=[]
    ),
)

# The stocktakes are untyped, so only the column names from the header are known.
STOCKTAKES = Dataset(
    "stocktakes",
    """count_id string, counted_on string, shop_id string, shop_name string, floor_area string,
    audited string, checkers string, note string, item_code string, item_name string,
    unit_weight string, chilled string, allergens string, origin string, units string,
    waste string""",
    Declarations(
        key=["count_id", "item_code"],
        fds=[
            ("count_id", ["counted_on", "shop_id", "audited", "checkers", "note"]),
            ("shop_id", ["shop_name", "floor_area"]),
            (
                "item_code",
                ["item_name", "unit_weight", "chilled", "allergens", "origin"],
            ),
        ],
    ),
)

COMMA_CELLS = Dataset(
    "comma_cells",
    "cell_id bigint, cell_text string, is_list boolean",
    Declarations(key="cell_id"),
)


@dataclass(frozen=True)
class CsvArchive:
    """A table of raw CSV files whose records follow the schema of ``content``."""

    name: str
    content: Dataset

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        schema = "file_id bigint, file_name string, csv_bytes binary"
        return spread(read_table(spark, data_dir, self.name, schema))

    def unpack(self, spark: SparkSession, data_dir: str) -> str:
        """Extract the files and return their directory, which is deleted on application exit."""
        scratch_dir = new_scratch_path(spark, self.name)
        unpack_files(self.read(spark, data_dir), scratch_dir)
        files.remove_at_exit(spark, scratch_dir)
        return scratch_dir


ORDER_FILES = CsvArchive("order_files", CAFE_ORDERS)
ENROLMENT_FILES = CsvArchive("enrolment_files", ENROLMENTS)
STOCK_FILES = CsvArchive("stock_files", STOCKTAKES)


def build_3nf_tables(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> Normalization:
    """Lazily normalize a dataset to 3NF without validating its declared constraints."""
    df = dataset.read(spark, data_dir)
    return normalize(df, dataset.declared, NormalForm.THIRD, on_violation="trust")
