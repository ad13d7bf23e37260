"""Explicit schemas of the input tables.

Jobs read with these instead of inferring types, so a malformed file fails loudly
and the scan needs no extra pass over the data.
"""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("ID_cliente", T.LongType()),
    T.StructField("CodigoCompra", T.StringType()),
    T.StructField("DiaCompra", T.TimestampNTZType()),
    T.StructField("ValorTotal", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CREDIT_RECORDS = T.StructType([
    T.StructField("data_ref", T.DateType()),
    T.StructField("index", T.LongType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("posse_de_veiculo", T.StringType()),
    T.StructField("posse_de_imovel", T.StringType()),
    T.StructField("qtd_filhos", T.LongType()),
    T.StructField("tipo_renda", T.StringType()),
    T.StructField("educacao", T.StringType()),
    T.StructField("estado_civil", T.StringType()),
    T.StructField("tipo_residencia", T.StringType()),
    T.StructField("idade", T.LongType()),
    T.StructField("tempo_emprego", T.DoubleType()),
    T.StructField("qt_pessoas_residencia", T.DoubleType()),
    T.StructField("renda", T.DoubleType()),
    T.StructField("mau", T.BooleanType()),
])

SHOPPING_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("Administrative", T.LongType()),
    T.StructField("Administrative_Duration", T.DoubleType()),
    T.StructField("Informational", T.LongType()),
    T.StructField("Informational_Duration", T.DoubleType()),
    T.StructField("ProductRelated", T.LongType()),
    T.StructField("ProductRelated_Duration", T.DoubleType()),
    T.StructField("BounceRates", T.DoubleType()),
    T.StructField("ExitRates", T.DoubleType()),
    T.StructField("PageValues", T.DoubleType()),
    T.StructField("SpecialDay", T.DoubleType()),
    T.StructField("Month", T.StringType()),
    T.StructField("OperatingSystems", T.IntegerType()),
    T.StructField("Browser", T.IntegerType()),
    T.StructField("Region", T.IntegerType()),
    T.StructField("TrafficType", T.IntegerType()),
    T.StructField("VisitorType", T.StringType()),
    T.StructField("Weekend", T.BooleanType()),
    T.StructField("Revenue", T.BooleanType()),
])

ACTOR = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

FILM = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("rental_duration", T.IntegerType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("length", T.IntegerType()),
    T.StructField("replacement_cost", T.DecimalType(5, 2)),
    T.StructField("rating", T.StringType()),
])

FILM_ACTOR = T.StructType([
    T.StructField("actor_id", T.LongType()),
    T.StructField("film_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

RENTER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("create_date", T.TimestampNTZType()),
])

PAYMENT = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.IntegerType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", T.TimestampNTZType()),
])

SCHEMAS = {
    "purchases": PURCHASES,
    "credit_records": CREDIT_RECORDS,
    "shopping_sessions": SHOPPING_SESSIONS,
    "actor": ACTOR,
    "film": FILM,
    "film_actor": FILM_ACTOR,
    "renter": RENTER,
    "payment": PAYMENT,
}
