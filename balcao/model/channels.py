"""Human-readable labels for sales channels and traffic sources."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

# Channel groups: first-party channels keep their names, and marketplaces are identified by prefix.
OWN_CHANNELS = ("Site", "App")
MARKETPLACE_PREFIX = "Mktp"
MARKETPLACE = "Marketplace"
OTHER = "Outros"
CHANNEL_GROUPS = (*OWN_CHANNELS, MARKETPLACE, OTHER)

# Traffic labels by source. The first keyword that matches the medium is used; None is the fallback.
BRANDING_SOURCE = "4. Brand Awareness"
TRAFFIC_LABELS = {
    "1. Pagos": {
        "google": "Google Pago",
        "facebook": "Facebook Pago",
        None: "Outros Pago",
    },
    "2. Não Pagos": {"google": "Google Orgânico", None: "Orgânico"},
    "3. CRM": {None: "CRM"},
    BRANDING_SOURCE: {None: "Brand Awareness"},
}

# Medium values classified as AI search when no source above matches, and their label.
AI_MEDIA = ("perplexity", "chatgpt")
AI_LABEL = "IA"

# Default for a null medium in the channel dimension, and the separator between channel group and traffic label.
UNKNOWN_MEDIUM = "nao_identificado"
LABEL_SEPARATOR = " - "


def channel_group() -> Column:
    """Classify the sales channel as Site, App, Marketplace or Outros."""
    channel = col("des_canal_venda_final")
    own_channel = when(channel.isin(*OWN_CHANNELS), channel)
    return own_channel.when(
        channel.startswith(MARKETPLACE_PREFIX), MARKETPLACE
    ).otherwise(OTHER)


def traffic_label() -> Column:
    """Derive the traffic label from the source and the cleaned medium."""
    source = col("fonte_de_trafego_nivel_1")
    medium = col("des_midia_canal")
    label_exprs = [
        when(
            source == source_name,
            when(medium.contains(keyword), label) if keyword else label,
        )
        for source_name, labels in TRAFFIC_LABELS.items()
        for keyword, label in labels.items()
    ]
    return coalesce(*label_exprs, when(medium.isin(*AI_MEDIA), AI_LABEL), lit(OTHER))


def channel_label() -> Column:
    """Group and traffic together, like ``Site - Google Pago``."""
    return concat_ws(LABEL_SEPARATOR, channel_group(), traffic_label())


def all_channel_labels() -> tuple[str, ...]:
    """Return all possible values of :func:`channel_label`."""
    traffic_labels = [
        *(label for labels in TRAFFIC_LABELS.values() for label in labels.values()),
        AI_LABEL,
        OTHER,
    ]
    return tuple(
        f"{group}{LABEL_SEPARATOR}{label}"
        for group in CHANNEL_GROUPS
        for label in traffic_labels
    )
