"""Reports on orders: service levels, stages, slots, cancellations, calls, one-time codes and billing."""
