"""Table specs: the single description of every table.

A spec lists each column with its Spark type, its maximum text length, whether
a newly created row must carry it, and the default a new row takes when the
feed leaves it empty.  It also declares the primary key, the unique keys and
the foreign keys.  The loader, the validators and the data dictionary are all
driven by these specs, so the rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

NOW_DEFAULT = "now"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str  # Spark simple type string: bigint, int, string, boolean, date, timestamp_ntz
    max_len: int | None = None
    required: bool = False
    default: object | None = None
    checked: bool = True  # False: a value that doesn't fit never rejects its row


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None = "id"
    unique: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()  # looked up often, but neither unique nor a reference
    foreign_keys: tuple[ForeignKey, ...] = ()
    stored: bool = True
    aliases: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


def _c(name, dtype, max_len=None, required=False, default=None, checked=True):
    return Column(name, dtype, max_len, required, default, checked)


TABLES: dict[str, TableSpec] = {}


def _register(spec: TableSpec) -> TableSpec:
    TABLES[spec.name] = spec
    return spec


_register(TableSpec("aerolinea", (
    _c("id", "bigint"),
    _c("nombre", "string", 80, True),
    _c("codigo_iata", "string", 3, True),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), unique=("codigo_iata",)))

_register(TableSpec("aeropuerto", (
    _c("id", "bigint"),
    _c("codigo_iata", "string", 3, True),
    _c("nombre", "string", 150, True),
    _c("ciudad", "string", 100, True),
    _c("pais", "string", 100, True),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), unique=("codigo_iata",)))

_register(TableSpec("terminal", (
    _c("id", "bigint"),
    _c("nombre", "string", 50, True),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
)))

_register(TableSpec("puerta", (
    _c("id", "bigint"),
    _c("terminal_id", "bigint", required=True),
    _c("identificador", "string", 20, True),
    _c("estado", "string", 30, default="LIBRE"),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), foreign_keys=(ForeignKey("terminal_id", "terminal"),)))

_register(TableSpec("aeronave", (
    _c("id", "bigint"),
    _c("ridaficial", "string", 20, True),
    _c("modelo", "string", 80, True),
    _c("capacidad_pasajeros", "int", required=True),
    _c("estado", "string", 30, default="OPERATIVA"),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
    _c("aerolinea_id", "bigint", required=True),
), unique=("ridaficial",), foreign_keys=(ForeignKey("aerolinea_id", "aerolinea"),),
    aliases={"capacidad": "capacidad_pasajeros"}))

_register(TableSpec("vuelo", (
    _c("id", "bigint"),
    _c("numero_vuelo", "string", 20, True),
    _c("fecha", "date", required=True),
    _c("hora_salida_programada", "timestamp_ntz", required=True),
    _c("llegada_programada", "timestamp_ntz", required=True),
    _c("aeronave_id", "bigint", required=True),
    _c("aerolinea_id", "bigint", required=True),
    _c("puerta_id", "bigint"),
    _c("aeropuerto_origen_id", "bigint", required=True),
    _c("aeropuerto_destino_id", "bigint", required=True),
    _c("capacidad_pasajeros", "int", required=True),
    _c("tiempo_embarque", "timestamp_ntz", checked=False),
    _c("resultado", "string", 20, checked=False),
    _c("observacion", "string", 255, checked=False),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), indexed=("numero_vuelo", "fecha"), foreign_keys=(
    ForeignKey("aerolinea_id", "aerolinea"),
    ForeignKey("aeronave_id", "aeronave"),
    ForeignKey("puerta_id", "puerta"),
    ForeignKey("aeropuerto_origen_id", "aeropuerto"),
    ForeignKey("aeropuerto_destino_id", "aeropuerto"),
)))

_register(TableSpec("pasajero", (
    _c("id", "bigint"),
    _c("nombre", "string", 80, True),
    _c("apellido", "string", 80, True),
    _c("documento", "string", 50, True),
    _c("email", "string", 100),
    _c("telefono", "string", 30),
    _c("check_in", "boolean", default=False),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), unique=("documento",)))

_register(TableSpec("ticket_aereo", (
    _c("id", "bigint"),
    _c("pnr", "string", 20, True),
    _c("pasajero_id", "bigint", required=True),
    _c("vuelo_id", "bigint", required=True),
    _c("asiento", "string", 20),
    _c("estado_ticket", "string", 20, default="EMITIDO"),
    _c("fecha_emision", "timestamp_ntz", default=NOW_DEFAULT),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), unique=("pnr",), foreign_keys=(
    ForeignKey("pasajero_id", "pasajero"),
    ForeignKey("vuelo_id", "vuelo"),
), aliases={"PNR": "pnr", "PasajeroID": "pasajero_id", "VueloID": "vuelo_id",
            "Asiento": "asiento", "Estado": "estado_ticket", "FechaEmision": "fecha_emision"}))

_register(TableSpec("pase_abordar", (
    _c("id", "bigint"),
    _c("ticket_aereo_id", "bigint", required=True),
    _c("codigo", "string", 255, True),
    _c("emitido_en", "timestamp_ntz", default=NOW_DEFAULT),
    _c("validado", "boolean", default=False),
), unique=("codigo",), foreign_keys=(ForeignKey("ticket_aereo_id", "ticket_aereo"),),
    stored=False))

_register(TableSpec("equipaje", (
    _c("id", "bigint"),
    _c("tag", "string", 20, True),
    _c("ticket_aereo_id", "bigint", required=True),
    _c("vuelo_id", "bigint", required=True),
    _c("estado", "string", 30, default="REGISTRADO"),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), unique=("tag",), foreign_keys=(
    ForeignKey("ticket_aereo_id", "ticket_aereo"),
    ForeignKey("vuelo_id", "vuelo"),
)))

_register(TableSpec("embarque", (
    _c("id", "bigint"),
    _c("vuelo_id", "bigint", required=True),
    _c("ticket_aereo_id", "bigint", required=True),
    _c("puerta_id", "bigint", required=True),
    _c("hora_embarque", "timestamp_ntz", required=True),
    _c("estado", "string", 30, default="OK"),
    _c("creado_en", "timestamp_ntz", default=NOW_DEFAULT),
), foreign_keys=(
    ForeignKey("vuelo_id", "vuelo"),
    ForeignKey("ticket_aereo_id", "ticket_aereo"),
    ForeignKey("puerta_id", "puerta"),
)))

_register(TableSpec("log_cambios", (
    _c("id", "bigint"),
    _c("quien", "string", 100, True),
    _c("que", "string", 50, True),
    _c("entidad_id", "bigint", required=True),
    _c("accion", "string", 20, True),
    _c("detalles", "string"),
    _c("ts", "timestamp_ntz", default=NOW_DEFAULT),
), indexed=("que",), stored=False))

# Raw inputs: described by the dictionary, never loaded from feeds.
_register(TableSpec("escaneo", (
    _c("ord", "bigint"),
    _c("ticket_id", "bigint"),
    _c("vuelo_id", "bigint"),
    _c("puerta_id", "bigint"),
    _c("ts", "timestamp_ntz"),
), primary_key=None))

_register(TableSpec("hoja_carga", (
    _c("archivo", "string"),
    _c("hoja", "string"),
    _c("fila", "bigint"),
    _c("celdas", "array<string>"),
), primary_key=None))

# Flight registration requests, a sheet of their own with no stored table.
REGISTRATION_COLUMNS = ("numero_vuelo", "fecha", "hora_salida", "hora_llegada",
                        "aeronave_id", "aerolinea_id", "origen_id", "destino_id")

# The ten operational tables that are stored, and the twelve the dictionary describes.
STORED = ("aerolinea", "aeropuerto", "terminal", "puerta", "aeronave", "vuelo",
          "pasajero", "ticket_aereo", "equipaje", "embarque")
DESCRIBED = STORED + ("escaneo", "hoja_carga")

# Load order of the master tables: every parent before its children.
MASTER_ORDER = ("aerolinea", "aeropuerto", "terminal", "puerta", "aeronave", "vuelo", "pasajero")
DEPENDENT_ORDER = ("pase_abordar", "equipaje", "embarque")


def accepted_header_names(sheet: str) -> set[str] | None:
    """Header names a sheet's load understands; None for an unknown sheet."""
    if sheet == "registro_vuelo":
        return set(REGISTRATION_COLUMNS)
    spec = TABLES.get(sheet)
    if spec is None or sheet in ("escaneo", "hoja_carga"):
        return None
    return set(spec.names) | set(spec.aliases)


def nullable(table: str, column: str) -> bool:
    """Whether a stored row may leave the column empty."""
    c = TABLES[table].column(column)
    return not (c.required or c.default is not None or column == TABLES[table].primary_key)


def default_text(table: str, column: str) -> str | None:
    """A column's default as a database describes it."""
    default = TABLES[table].column(column).default
    if default == NOW_DEFAULT:
        return "CURRENT_TIMESTAMP"
    return str(int(default)) if isinstance(default, bool) else default


def key_kind(table: str, column: str) -> str | None:
    """PRI, UNI or MUL for a primary key, a unique key, and a reference or other indexed column."""
    spec = TABLES[table]
    if column == spec.primary_key:
        return "PRI"
    if column in spec.unique:
        return "UNI"
    return "MUL" if column in spec.indexed or any(k.column == column for k in spec.foreign_keys) else None


def references(names=STORED) -> list[tuple[str, str, str, str]]:
    """Every reference between the named tables as (table, column, parent, parent column)."""
    out = []
    for t in names:
        for fk in TABLES[t].foreign_keys:
            out.append((t, fk.column, fk.parent, fk.parent_column))
    return out


def declared_keys(names=STORED) -> list[tuple[str, str, str]]:
    """Every declared key of the named tables as (table, key name, column)."""
    out = []
    for t in names:
        spec = TABLES[t]
        out.append((t, "PRIMARY", spec.primary_key))
        for u in spec.unique:
            out.append((t, u, u))
    return out
