"""Jobs: staging with change capture, core tables and dimensions, marts, KPIs,
feed monitoring and analyses. Every job is a function of landed tables that
returns a lazy DataFrame; ``refresh.run_daily_refresh`` writes them in order.
"""
