"""Graph algorithms on ledger accounts: distance from alerts, connected components and risk propagation.

Each algorithm first reduces transfers to distinct edges and materializes its intermediate state, so
query plans stay short and losing an executor only requires recomputing the latest iterations.
"""
