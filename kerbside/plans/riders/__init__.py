"""Reports on riders: performance, time on duty, attendance, cash and tickets."""
