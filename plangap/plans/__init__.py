"""Plan creation and revision: derivation, what-if scenarios, phasing, allocation and uploads."""
