"""Traffic classification expressions over the standard flow columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netweir.functions.addresses import is_internal

SSH_PORT = 22
QUIC_PORT = 443
# Ports that outbound traffic is expected to use: HTTP, HTTPS, DNS, NTP and SSH.
STANDARD_PORTS = (80, 443, 53, 123, 22)


def from_inside() -> Column:
    return is_internal(F.col("src_addr"))


def to_inside() -> Column:
    return is_internal(F.col("dst_addr"))


def is_outbound() -> Column:
    """Match flows from an internal source to any non-internal destination, including empty or malformed addresses."""
    return from_inside() & ~to_inside()


def flow_direction() -> Column:
    """Classify a flow as OUTBOUND, INBOUND, INTERNAL or OTHER based on which endpoints are internal."""
    is_dst_internal = to_inside()
    internal_src_direction = F.when(is_dst_internal, "INTERNAL").otherwise("OUTBOUND")
    return (
        F.when(from_inside(), internal_src_direction)
        .when(is_dst_internal, "INBOUND")
        .otherwise("OTHER")
    )


def uses_port(port: int) -> Column:
    return (F.col("src_port") == port) | (F.col("dst_port") == port)


def is_ssh() -> Column:
    return uses_port(SSH_PORT)


def is_quic(port_column: str | None = None) -> Column:
    """Match UDP flows with port 443 in `port_column`, or on either endpoint if no column is given."""
    port_matches = (
        F.col(port_column) == QUIC_PORT if port_column else uses_port(QUIC_PORT)
    )
    return (F.col("proto") == "UDP") & port_matches


def is_nonstandard() -> Column:
    return is_outbound() & ~F.col("dst_port").isin(*STANDARD_PORTS)


def service_port() -> Column:
    """Return the lower port. Clients use high ephemeral ports, so it is the same for a request and its response."""
    return F.least("src_port", "dst_port")


def service_label(port_column: str) -> Column:
    """Build a protocol/port label, such as 'TCP/443'."""
    return F.concat("proto", F.lit("/"), F.col(port_column).cast("string"))
