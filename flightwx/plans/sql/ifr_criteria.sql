-- The ten instrument-flight criteria per IFR sector and time, restated from the raw archive.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@conf@,
@with_taf@,
@observed@,
@alt_flags@,
@alternates@,
@onscene@,
@criteria@
SELECT sector, time, month, hour, vfr_label, night, ifr_limit, alternate, t7, alternate7, t2, alternate2, cld_break, cld_break_apch, onscene_vfr, apch_min FROM criteria
