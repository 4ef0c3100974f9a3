-- Each label with its class and its published explanation.
select * from (values
    ('ATTENDED', 'attended', 'Attended'),
    ('P1', 'planned', 'P1 approved leave'),
    ('P2', 'planned', 'P2 public holiday'),
    ('P3', 'planned', 'P3 business travel'),
    ('P4', 'planned', 'P4 on assignment in another city'),
    ('P5', 'planned', 'P5 not a scheduled office day'),
    ('P6', 'planned', 'P6 not yet onboarded'),
    ('P7', 'planned', 'P7 post exit'),
    ('P8', 'planned', 'P8 shift pattern offset (inferred from attendance)'),
    ('O1', 'optimizable', 'O1 no-show on a scheduled day'),
    ('O2', 'optimizable', 'O2 unreported absence: recurring no-shows on scheduled days'),
    ('O3', 'optimizable', 'O3 partial day: present under the dwell threshold'),
    ('O4', 'optimizable', 'O4 desk booked and never used')
) catalogue(label, label_class, label_reason)
