"""Query plans for shipments and consols: parties, cargo, routing and operational performance."""
